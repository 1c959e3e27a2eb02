"""Synthetic town documents, small enough to verify test results by hand."""

from pyspark.sql import DataFrame, SparkSession

from termloom import Geo, IndexSpec, Numeric, Tag, Text
from termloom.sources.scratch import local_table

TOWN_SCHEMA = "doc_key string, name string, about string, tags string, size bigint, spot string, code binary"

ROWS = [
    (
        "town:1",
        "Old Harbour",
        "Boats and a lighthouse by the harbour.",
        "Sea, old",
        900,
        "10,50",
        b"\x00",
    ),
    (
        "town:2",
        "Smithfield",
        "The old market of the harbours; boating too.",
        "market",
        20_000,
        "10.1,50",
        b"\x03",
    ),
    (
        "town:3",
        "Highpass",
        "An old, very quiet harbour in the hills.",
        "old",
        None,
        "11,50",
        b"\x01",
    ),
    ("town:4", None, None, None, 50, "nowhere", None),
    ("farm:1", "Harbour Farm", "Not a town.", "sea", 5, "10,50", b"\x00"),
]

SPEC = IndexSpec(
    "towns",
    (
        Text("name", weight=2, phonetic="dm:en"),
        Text("about"),
        Tag("tags"),
        Numeric("size", sortable=True),
        Geo("spot"),
    ),
    prefixes=("town:",),
    payload_field="code",
)

PLAIN_SPEC = IndexSpec(
    "plain",
    (Text("name"), Text("about"), Numeric("size", sortable=True)),
    prefixes=("town:",),
)


def towns(spark: SparkSession, rows=ROWS) -> DataFrame:
    return local_table(spark, rows, TOWN_SCHEMA)
