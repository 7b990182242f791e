"""Every job whose result SQL can state, compared with that SQL (run by DuckDB)
on the smallest data set and on the copy with nulls, repeated rows and keys."""

import pytest

import compare as C
from conftest import data_dir
from tidepool.plans import auction, catalog, messages, staff, streams, traffic

BATCH_MODULES = [auction, catalog, messages, staff, traffic, streams]

# Stream forms stated by the SQL of their batch form.
STREAM_FORMS = {
    "bid_window_highest": auction.BID_WINDOW_HIGHEST_SQL,
    "bid_window_top_bidder": auction.BID_WINDOW_TOP_BIDDER_SQL,
    "bid_window_highest_processing": auction.BID_WINDOW_HIGHEST_PROCESSING_SQL,
    "bid_redelivery_dedup": auction.BID_REDELIVERY_DEDUP_SQL,
    "bidder_sessions": auction.BIDDER_SESSIONS_SQL,
    "auction_round_winners": auction.AUCTION_ROUND_WINNERS_SQL,
    "sensor_line_parse": traffic.SENSOR_LINE_PARSE_SQL,
    "sensor_tumbling_counts": traffic.SENSOR_TUMBLING_COUNTS_SQL,
    "sensor_sliding_counts": traffic.SENSOR_SLIDING_COUNTS_SQL,
    "sensor_gapped_counts": traffic.SENSOR_GAPPED_COUNTS_SQL,
    "sensor_session_counts": traffic.SENSOR_SESSION_COUNTS_SQL,
    "sensor_global_totals": traffic.SENSOR_GLOBAL_TOTALS_SQL,
    "sensor_running_sum": traffic.SENSOR_RUNNING_SUM_SQL,
    "sensor_count_window_sums": traffic.SENSOR_COUNT_WINDOW_SUMS_SQL,
    "sensor_count_sliding_sums": traffic.SENSOR_COUNT_SLIDING_SUMS_SQL,
    "message_word_count": messages.MESSAGE_WORD_COUNT_SQL,
    "windowed_word_count": messages.WINDOWED_WORD_COUNT_SQL,
    "word_running_counts": messages.WORD_RUNNING_COUNTS_SQL,
    "message_ingestion_window_counts": messages.MESSAGE_INGESTION_WINDOW_COUNTS_SQL,
    "message_dedup": messages.MESSAGE_DEDUP_SQL,
}

# Too large to compare row by row here (one row per sensor and minute); see below.
LARGE = {"sensor_minute_grid"}


def cases():
    out = []
    for mod in BATCH_MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and name.isupper():
                job = name[:-4].lower()
                if hasattr(mod, job) and job not in LARGE:
                    out.append(pytest.param(getattr(mod, job), getattr(mod, name), id=f"{mod.__name__.split('.')[-1]}.{job}"))
    for job, sql in STREAM_FORMS.items():
        out.append(pytest.param(getattr(streams, job), sql, id=f"streams.{job}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", cases())
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    got = C.rows_of_spark(job(spark, d))
    want = C.rows_of_sql(C.duck(d), sql)
    assert C.same(got, want), C.diff(got, want)


def test_minute_grid_totals_match_sql(spark):
    d = data_dir("sf0.001")
    g = traffic.sensor_minute_grid(spark, d)
    got = g.groupBy().agg({"readings": "sum", "car_count": "sum", "*": "count"}).first()
    con = C.duck(d)
    want = con.execute("SELECT sum(readings), sum(car_count), count(*) FROM (" + traffic.SENSOR_MINUTE_GRID_SQL + ")").fetchone()
    assert (got["sum(readings)"], got["sum(car_count)"], got["count(1)"]) == tuple(int(x) for x in want)
    assert g.select("sensor_id", "minute_start").distinct().count() == got["count(1)"]
