"""Ready-to-run corpus jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Vocabularies are read from ``$TOKENIZER_DIR``. Jobs expressible in SQL have a
DuckDB reference query in a ``*_SQL`` constant, which the tests compare their output against.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, octet_length, sha2, struct

from cardrisk.llm import bpe
from cardrisk.llm.boilerplate import remove_boilerplate
from cardrisk.llm.columns import assign_fold
from cardrisk.llm.decontamination import measure_contamination
from cardrisk.llm.jaccard import find_similarity_groups
from cardrisk.llm.language import fit_languages, identify_languages
from cardrisk.llm.neighbours import find_nearest_neighbours
from cardrisk.llm.pieces import resolve_tokenizer_path
from cardrisk.llm.quality import QualityModel, fit_quality, score_quality
from cardrisk.llm.token_files import read_token_files, write_token_files
from cardrisk.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from cardrisk.workspace import work_folder

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2
MIN_QUALITY_SCORE = 0.7
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train on the labels in ``data_dir``, holding out a quarter of the documents."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs.filter(assign_fold(4) != 2), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        (assign_fold(4) == 2).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and read the stream index from the files."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = work_folder(spark, "tokens")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT
    )
    return read_token_files(output_dir, with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_languages(docs.filter(assign_fold(5) != 0))
    )
    return predictions.select(
        "doc_id", (assign_fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and ``URL_RULES`` verdict. Unmatched pages are allowed."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located p LEFT JOIN rules r
  ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), count=20
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS)).select(
        "doc_id",
        (octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return remove_boilerplate(docs).drop("source")


BOILERPLATE_FREE_TEXTS_SQL = """
WITH lines AS (
    SELECT doc_id, source, line, position, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, position)
),
widespread AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT [source]) >= 5
),
rebuilt AS (
    SELECT doc_id, count(*) FILTER (gone) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT gone), '') AS text
    FROM (SELECT *, bare IN (FROM widespread) AS gone FROM lines) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed, 0)::INTEGER AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the most coverage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return find_similarity_groups(
        read_corpus_table(spark, data_dir, "documents"), length=4, threshold=0.85
    )


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM worded)
    WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 85 * (x.n + y.n - common)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
"""
