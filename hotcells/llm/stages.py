"""Run a pipeline of stages over documents, with checkpoints so restarts skip completed stages."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.runtime import interim_tables, release_tables
from hotcells.sources.folders import Folder
from hotcells.sources.tables import read_table

# Takes a session, the previous stage's documents and the data directory; returns new documents.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored until the next one is complete."""
    docs = read_table(spark, data_dir, "documents")
    previous_outputs = []
    with interim_tables(spark) as retain_final:
        for _, stage in stages:
            with interim_tables(spark) as retain:
                docs = retain(stage(spark, docs, data_dir))
            release_tables(*previous_outputs)
            previous_outputs = [docs]
        return retain_final(docs)


def resume_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str,
    inputs: Sequence[str] = ("documents",),
) -> DataFrame:
    """Like :func:`run_stages`, but checkpoint each result to ``<output_dir>/<number>_<name>``.

    Checkpoints are committed atomically and never deleted, so a rerun resumes after the latest one.
    Raises ``FileExistsError`` if ``inputs``, the tables that the stages read, have changed since
    the earlier run, or if the directory holds output from different stages.
    """
    folder = Folder(spark, output_dir)
    marker = f"inputs-{_fingerprint(spark, data_dir, inputs):016x}"
    names = [f"{number}_{name}" for number, (name, _) in enumerate(stages, 1)]
    if unexpected := set(folder.children()) - {marker, *names}:
        raise FileExistsError(
            f"{output_dir} holds {sorted(unexpected)}, from other inputs or stages"
        )
    (folder / marker).create()
    n_completed = max(
        (n for n, name in enumerate(names, 1) if (folder / name).exists()), default=0
    )
    paths = [f"{data_dir}/documents.parquet", *((folder / name).path for name in names)]
    for index, (_, stage) in enumerate(stages[n_completed:], n_completed):
        with Folder(spark, paths[index + 1]).publishing() as staging, interim_tables(
            spark
        ):
            stage(spark, spark.read.parquet(paths[index]), data_dir).write.parquet(
                staging.path
            )
    return spark.read.parquet(paths[-1])


def _fingerprint(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> int:
    """Hash the names, sizes and modification times of the tables' non-empty data files."""
    metadata_cols = (
        "_metadata.file_name, _metadata.file_size, _metadata.file_modification_time"
    )
    checksum = 0
    for table in tables:
        hashes = read_table(spark, data_dir, table).selectExpr(
            f"xxhash64({metadata_cols}) AS file"
        )
        checksum += hashes.distinct().agg(F.bit_xor("file")).first()[0] or 0
    return checksum % 2**64
