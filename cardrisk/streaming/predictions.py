"""Score a stream with a saved, pretrained model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardrisk.folders import Folder
from cardrisk.models.classifier import FraudModel
from cardrisk.models.features import row_features
from cardrisk.operators.wire import has_id
from cardrisk.sources.stores import Sink
from cardrisk.streaming.runner import Schedule, start_append_query


def start_model_scoring(
    stream: DataFrame, schedule: Schedule, model_folder: Folder, output: Sink
) -> StreamingQuery:
    """Append each transaction's fraud probability, using a model trained on ``row_features``.

    The model uses only row-level features, so the job is stateless and needs no shuffle.
    """
    model = FraudModel.load(model_folder, row_features())
    return start_append_query(model.predict(stream.filter(has_id())), output, schedule)
