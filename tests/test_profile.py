"""The source profile equals counts taken directly from the Parquet files."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pyarrow as pa

from cohortflow import jobs
from cohortflow.sources import TABLES


def _expected(data_dir):
    out = set()
    for t in TABLES:
        tbl = pq.read_table(os.path.join(data_dir, f"{t}.parquet"))
        for name in tbl.column_names:
            col = tbl[name]
            nulls = col.null_count
            if pa.types.is_string(col.type):
                blanks = pc.sum(pc.equal(pc.utf8_trim_whitespace(col), "")).as_py() or 0
            elif pa.types.is_list(col.type):
                blanks = pc.sum(pc.equal(pc.list_value_length(col), 0)).as_py() or 0
            else:
                blanks = 0
            out.add((t, name.lower(), tbl.num_rows, nulls, blanks))
    return out


def test_source_profile_matches_files(spark, sf001):
    got = {tuple(r) for r in jobs.source_profile(spark, sf001).collect()}
    assert got == _expected(sf001)
    assert all(n + b <= rows for _, _, rows, n, b in got)
