"""Run lineage: four values, minted once per run, stamped on every row it writes."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.functions.timefns import as_utc_datetime


def pipeline_id(source: str) -> str:
    """Fixed id of a source's grid pipeline, e.g. ``weather-grid``."""
    return f"{source}-grid"


@dataclass(frozen=True)
class RunContext:
    """Identity of one run; every row of the run carries the same values, so a
    replay of the run writes identical rows."""
    insertion_id: str
    inserted_at: dt.datetime

    @classmethod
    def mint(cls) -> "RunContext":
        """A new identity: a random id and the present time."""
        return cls(str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc))

    def stamp(self, df: DataFrame, source: str, data_type: str) -> DataFrame:
        """Append data_type, pipeline_run_id, insertion_id and inserted_at, in that order."""
        since_epoch = as_utc_datetime(self.inserted_at) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return df.select(
            *df.columns,
            F.lit(data_type).alias("data_type"),
            F.lit(pipeline_id(source)).alias("pipeline_run_id"),
            F.lit(self.insertion_id).alias("insertion_id"),
            F.timestamp_micros(F.lit(since_epoch // dt.timedelta(microseconds=1))).alias("inserted_at"))
