"""Looking at plans and stored files, and stopping jobs at a chosen point."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as printed:
        df.explain("formatted")
    return printed.getvalue()


@contextmanager
def planned_writes(like: Path | str) -> Iterator[list[str]]:
    """The plans of those Parquet writes in the block that have the columns of the stored dataset ``like``."""
    plans, write = [], DataFrameWriter.parquet

    def explaining(writer, *args, **kwargs):
        session = writer._df.sparkSession
        stored = session.read.parquet(str(like))
        if set(stored.columns) == set(writer._df.columns):
            frames = {"stored": stored, "new_rows": writer._df.select(*stored.columns)}
            plans.append(
                session.sql(
                    "EXPLAIN INSERT INTO {stored} SELECT * FROM {new_rows}", **frames
                ).first()[0]
            )
        write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", explaining)
        yield plans


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """The same rows, and a counter of how many have been read, however often."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count, df.schema), counter


def get_data_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """The data files anywhere under ``folder``, in order of name, with the time each was written."""
    return {
        path: path.stat().st_mtime_ns for path in sorted(Path(folder).rglob("part-*"))
    }


def list_state_partitions(dataset: Path | str) -> set[str]:
    return {
        path.parent.name.removeprefix("state=")
        for path in get_data_file_mtimes(dataset)
    }


class SimulatedCrash(Exception):
    """Stands for the application dying."""


@contextmanager
def stopped_at(target: str) -> Iterator[None]:
    """Expect the block to die when it reaches the function with the dotted name ``target``."""

    def die(*args, **kwargs):
        raise SimulatedCrash(target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target, die)
        yield
