from pathlib import Path

import pyarrow.parquet as pq

from studymart.sources.platform import QUIZ_ATTEMPT
from studymart.sources.scratch import get_scratch_root
from studymart.streaming.feeds import Feed, replay
from tests.support import make_df
from tests.test_warehouse import TABLES


def test_replay_writes_landing_files_with_zstd_compression(spark):
    row_groups = []

    def job(stream):
        files = Path(get_scratch_root(spark).removeprefix("file:")).glob(
            "landing-*/quiz_attempt/*.parquet"
        )
        row_groups.extend(pq.ParquetFile(file).metadata.row_group(0) for file in files)
        return stream.writeStream.format("noop")

    attempts = make_df(spark, QUIZ_ATTEMPT.ddl, TABLES["quiz_attempt"]).coalesce(1)
    replay(job, [Feed(QUIZ_ATTEMPT, attempts, "recorded_at")], stops=[])
    assert [(group.num_rows, group.column(0).compression) for group in row_groups] == [
        (6, "ZSTD")
    ]
