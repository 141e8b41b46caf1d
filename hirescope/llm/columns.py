"""Column handling shared by the corpus operators."""

from __future__ import annotations

import pathlib
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PACKAGE = pathlib.Path(__file__).resolve().parents[1]
SLICE_BYTES = 4_000_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; a null text is empty.

    Other columns are left behind, so their names can't clash with the operators' own.
    """
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def raw_sha256(text: Column) -> Column:
    """SHA-256 of a text as it is, which tells apart the texts of rows that repeat an id."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text are in ``gone`` (``doc_id``, ``raw_sha256``)."""
    gone = gone.select(F.col("doc_id").alias("gone_id"), F.col("raw_sha256").alias("gone_sha256")).distinct()
    same_text = raw_sha256(F.coalesce(docs["text"], F.lit(""))) == gone["gone_sha256"]
    return docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & same_text, "left_anti")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` from a reliable checkpoint, with the shuffle files behind it freed at once.

    Otherwise they stay until the driver happens to collect its garbage.
    """
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        conf.set(name, before)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``SLICE_BYTES``: as Python objects they take several times that."""
    for batch in batches:
        step = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


_shipped: set[str] = set()


def ship_package(context: SparkContext) -> None:
    """Send this package to the executors, once per application.

    Executors then import it, so tables that its modules build are kept from one
    task to the next.
    """
    if context.applicationId in _shipped:
        return
    path = pathlib.Path(tempfile.mkdtemp(prefix="hirescope-")) / f"{PACKAGE.name}.zip"
    with zipfile.ZipFile(path, "w") as archive:
        for source in sorted(PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(PACKAGE.parent))
    context.addPyFile(str(path))
    _shipped.add(context.applicationId)


def map_texts(docs: DataFrame, rows: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``rows`` to each Arrow batch of ``docs``.

    ``rows`` takes a record batch and returns a dict of column lists that fits
    ``schema``. It must not matter where a batch ends: a task holds one slice of rows at
    a time.
    """
    ship_package(docs.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def batches(parts):
        for batch in slices(parts):
            yield pa.RecordBatch.from_pydict(rows(batch), schema=arrow_schema)

    return docs.mapInArrow(batches, schema)


def keep_rows(docs: DataFrame, keep: Callable[[pa.RecordBatch], list[bool]], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` for which ``keep`` says so, judged one by one and never moved.

    ``keep`` takes a record batch with the column ``text``, where a null text is empty.
    """
    ship_package(docs.sparkSession.sparkContext)
    at = docs.columns.index(text_col)

    def batches(parts):
        for batch in slices(parts):
            texts = pc.fill_null(batch.column(at), "")
            yield batch.filter(pa.array(keep(pa.RecordBatch.from_arrays([texts], ["text"])), pa.bool_()))

    return docs.mapInArrow(batches, docs.schema)
