"""MongoDB-backed stores. Requires the MongoDB Spark connector."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from cardrisk.operators.uniqueness import unseen
from cardrisk.schemas import (
    BATCH_ID_SCHEMA,
    LONG,
    STORED_ALERT_SCHEMA,
    STORED_TRANSACTION_SCHEMA,
    TEXT,
    WIRE_NAMES,
    build_schema,
)
from cardrisk.sources.stores import Store, Stores
from cardrisk.sources.tables import conform_to_schema

# Maximum number of ids to push down to the database in one indexed query.
MAX_IDS_PER_QUERY = 10_000

# Wall-clock time changes when a write is retried, so it is excluded from the document key.
_WALL_CLOCK_COLUMN = "detected_at"


@dataclass(frozen=True)
class MongoStore(Store):
    """A MongoDB collection that stores every row, including duplicates.

    Each document's ``_id`` combines the write id, a content hash and a sequence number among
    duplicates. Writes are therefore idempotent: retrying a partial write adds only the missing rows.
    """

    spark: SparkSession
    uri: str = field(repr=False)
    database: str
    collection: str
    schema: StructType

    def _location(self) -> dict[str, str]:
        namespace = {"database": self.database, "collection": self.collection}
        return {"connection.uri": self.uri} | namespace

    def _document(self) -> StructType:
        return build_schema(
            **{WIRE_NAMES.get(f.name, f.name): f.dataType for f in self.schema}
        )

    def _upsert(self, documents_df: DataFrame, write_id: str, key_col: str) -> None:
        upsert_options = {
            "operationType": "replace",
            "upsertDocument": "true",
            "idFieldList": key_col,
        }
        output_df = documents_df.withColumnsRenamed(WIRE_NAMES).withColumn(
            "write_id", lit(write_id)
        )
        output_df.write.save(
            format="mongodb", mode="append", **self._location(), **upsert_options
        )

    def append(self, rows: DataFrame, write_id: str) -> None:
        content_cols = [
            name for name in self.schema.names if name != _WALL_CLOCK_COLUMN
        ]
        timestamp_aggs = (
            [F.max(_WALL_CLOCK_COLUMN).alias(_WALL_CLOCK_COLUMN)]
            if _WALL_CLOCK_COLUMN in self.schema.names
            else []
        )
        counts_df = (
            conform_to_schema(rows, self.schema)
            .groupBy(*content_cols)
            .agg(count("*").alias("n"), *timestamp_aggs)
        )
        numbered_df = counts_df.withColumn("n", explode(sequence(lit(1), "n")))
        document_id = concat_ws(
            "/", lit(write_id), sha2(to_json(struct(*content_cols)), 256), "n"
        )
        self._upsert(
            numbered_df.select(document_id.alias("_id"), *self.schema.names),
            write_id,
            "_id",
        )

    def read(self, without: str | None = None) -> DataFrame:
        """Read the collection using the store's schema, which excludes MongoDB's ``_id`` field."""
        documents_df = self.spark.read.load(
            format="mongodb",
            schema=build_schema(self._document(), write_id=TEXT),
            **self._location(),
        )
        if without is not None:
            documents_df = documents_df.filter(~col("write_id").eqNullSafe(without))
        return documents_df.drop("write_id").toDF(*self.schema.names)


class MongoTransactionStore(MongoStore):
    """A store with one document per ``transaction_id``. Index that field: every write queries it."""

    def append(self, rows: DataFrame, write_id: str) -> None:
        """Upsert the first row for each transaction id not already stored by another write."""
        rows = conform_to_schema(rows, self.schema)
        self._upsert(
            unseen(rows, self.read_for(rows, write_id)), write_id, "transaction_id"
        )

    def read_for(self, rows: DataFrame, without: str | None = None) -> DataFrame:
        """Look up the batch's ids using the index, falling back to a full scan for large batches."""
        id_rows = rows.select("transaction_id").take(MAX_IDS_PER_QUERY + 1)
        if len(id_rows) > MAX_IDS_PER_QUERY:
            return self.read(without)
        return self.read(without).filter(
            col("transaction_id").isin([row[0] for row in id_rows])
        )


def mongo_stores(
    spark: SparkSession,
    uri: str,
    database: str,
    transactions_collection: str = "transactions",
    alerts_collection: str = "fraud_alerts",
    progress_collection: str = "alert_counts",
) -> Stores:
    """Create the MongoDB stores that a scoring job writes to."""
    return Stores(
        MongoTransactionStore(
            spark,
            uri,
            database,
            transactions_collection,
            build_schema(STORED_TRANSACTION_SCHEMA, BATCH_ID_SCHEMA),
        ),
        MongoStore(spark, uri, database, alerts_collection, STORED_ALERT_SCHEMA),
        MongoStore(
            spark,
            uri,
            database,
            progress_collection,
            build_schema(BATCH_ID_SCHEMA, alerts=LONG),
        ),
    )
