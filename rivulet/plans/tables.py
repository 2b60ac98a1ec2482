"""Loading the record tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.sources.topics import read_table

TOPIC_RECORDS = "topic_records"
WIRE_RECORDS = "wire_records"
PUBLISH_REQUESTS = "publish_requests"
CONSUMER_COMMITS = "consumer_commits"
TOPIC_CATALOG = "topic_catalog"
RECORD_ARRIVALS = "record_arrivals"

# Topic names of the three pipelines, as the topic catalog lists them.
TRANSFORM_INPUT = "input-topic"
TRANSFORM_OUTPUT = "output-topic"
MERGE_INPUTS = ("merge-input-topic-1", "merge-input-topic-2")
MERGE_OUTPUT = "merge-output-topic-1"
JOIN_LEFT = "join-input-topic-1"
JOIN_RIGHT = "join-input-topic-2"
JOIN_OUTPUT = "join-output-topic"


def load(spark: SparkSession, folder: str, name: str, streaming: bool = False, **kw) -> DataFrame:
    return read_table(spark, folder, name, streaming=streaming, **kw)


def pipeline_topics(catalog: DataFrame) -> dict[str, tuple[list[str], str]]:
    """Input topics and output topic of each pipeline, as the catalog assigns them.

    Reads the catalog's ``pipeline`` and ``role`` columns (a handful of
    configuration rows).  Input topics are sorted; for the join the left
    topic comes first.
    """
    rows = catalog.select("topic", "pipeline", "role").collect()
    out: dict[str, tuple[list[str], str]] = {}
    for name in ("transform", "merge", "join"):
        mine = [r for r in rows if r.pipeline == name]
        outputs = [r.topic for r in mine if r.role == "output"]
        if name == "join":
            inputs = [r.topic for r in mine if r.role == "left"] + [r.topic for r in mine if r.role == "right"]
        else:
            inputs = sorted(r.topic for r in mine if r.role == "input")
        if not inputs or len(outputs) != 1:
            raise ValueError(f"the topic catalog does not configure the {name} pipeline")
        out[name] = (inputs, outputs[0])
    return out
