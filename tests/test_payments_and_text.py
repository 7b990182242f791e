"""Payment files, text-file streams and Kafka records, on small hand-made files."""

import datetime as dt
import os

import pytest

import compare as C
from tidepool.plans import payments as P
from tidepool.plans import streams as S
from tidepool.streaming.sources import decode_kafka, kafka_options

HEADER = "transaction_id,customer_id,item_id,amount_paid"
# Invented payment lines, with the usual faults.
FILES = {
    "a.csv": [HEADER, "T1,7,100,19.03", "T2, 8 ,101,5.00", "", "T3,7,102,-2.5", "T4,9,103,n/a",
              "T5,7,104,1e7", "T6,7,105,3.5\r", '"T7",9,106,.5', "T8,10,107", "T9,11,108,1.0,extra"],
    "late/b.csv": ["TRANSACTION_ID,CUSTOMER_ID,ITEM_ID,AMOUNT_PAID", "T1,7,100,19.03", "U1,99999999999,1,1.0",
                   "U2,-3,+4,0"],
    "late/deep/c.csv": [HEADER],
}
VALID = {("a.csv", 2), ("a.csv", 5), ("a.csv", 7), ("a.csv", 9), ("late/b.csv", 2), ("late/b.csv", 4)}


@pytest.fixture()
def tree(scratch):
    root = os.path.join(scratch, "tree")
    for name, lines in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    return root


def test_load_splits_valid_and_quarantined_lines(spark, tree, scratch):
    out = P.load_payments(spark, tree, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    got = {(r["file_name"], r["line_no"]): tuple(r)[:4] for r in out.collect()}
    assert set(got) == VALID
    assert got[("a.csv", 7)] == ("T5", 7, 104, 1e7) and got[("a.csv", 9)] == ('"T7"', 9, 106, 0.5)
    q = {(r["file_name"], r["line_no"]) for r in spark.read.parquet(os.path.join(scratch, "q")).collect()}
    data = {(f, i + 1) for f, ls in FILES.items() for i, line in enumerate(ls) if i > 0 and line != ""}
    assert q == data - VALID


def test_strict_report_and_strict_read(spark, tree):
    rep = {r["file_name"]: (r["data_lines"], r["bad_lines"], r["first_bad_line"]) for r in P.strict_report(spark, tree).collect()}
    assert rep == {"a.csv": (9, 5, 3), "late/b.csv": (3, 1, 3), "late/deep/c.csv": (0, 0, None)}
    with pytest.raises(P.StrictReadError):
        P.strict_read(spark, tree)


def test_pipe_lines_and_line_counts_and_totals(spark, tree, scratch):
    lines = sorted(r["line"] for r in P.convert_to_pipe(spark, tree, os.path.join(scratch, "pipe")).collect())
    assert lines == sorted(['T1|7|100|19.03', 'T3|7|102|-2.5', 'T5|7|104|1.0E7', '"T7"|9|106|0.5', 'T1|7|100|19.03',
                            'U2|-3|4|0.0'])
    counts = {r["file_name"]: r["lines"] for r in P.tree_line_counts(spark, tree).collect()}
    assert counts == {k: len(v) for k, v in FILES.items()}
    totals = {r["customer_id"]: (r["payments"], r["total_paid"]) for r in P.customer_paid_totals(spark, tree).collect()}
    assert totals == {7: (4, 19.03 - 2.5 + 1e7 + 19.03), 9: (1, 0.5), -3: (1, 0.0)}


def test_text_file_word_count_stream(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    # Invented chat lines; the second file adds an empty line and a line of separators.
    with open(os.path.join(folder, "part-1.txt"), "w", newline="") as fh:
        fh.write("Hello world\nhello, HELLO\r\n")
    with open(os.path.join(folder, "part-2.txt"), "w", newline="") as fh:
        fh.write("\n,,,\n,a b\n")
    got = {r["word"]: r["count"] for r in S.text_files_word_count(spark, folder, os.path.join(scratch, "wc")).collect()}
    assert got == {"hello": 3, "world": 1, "": 2, "a": 1, "b": 1}


def test_delimited_records_keep_order_and_empty_records(spark, scratch):
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    records = ["9,3", "", "9,2\n", "4,9", "", "x"]
    for i, chunk in enumerate([records[:2], records[2:5], records[5:]]):
        with open(os.path.join(folder, f"batch-{i:03d}.txt"), "w", newline="") as fh:
            fh.write("".join(r + "|" for r in chunk))
    got = S.delimited_records(spark, folder, os.path.join(scratch, "out"), "|", max_files=1)
    assert [r["record"] for r in got.orderBy("seq").collect()] == records
    assert [r["seq"] for r in got.orderBy("seq").collect()] == list(range(1, 7))


def test_kafka_records_decode_to_the_message_shape(spark):
    # Invented Kafka records.
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(bytearray(b"room-1"), bytearray("héllo".encode()), "chat-lines", 0, 5, t), (None, None, "chat-lines", 1, 6, t)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = [tuple(r) for r in decode_kafka(df).orderBy("msg_offset").collect()]
    assert got[0][:5] == ("chat-lines", 0, 5, "room-1", "héllo") and got[1][3:5] == (None, None)
    opts = kafka_options("broker:9092", "chat-lines", min_partitions=8)
    assert opts["subscribe"] == "chat-lines" and opts["minPartitions"] == "8"


def test_repeated_bookings_are_owed_back(spark):
    rows = [("t1", 1, 7, 5.0), ("t1", 1, 7, 5.0), ("t1", 1, 7, 5.0), ("t1", 1, 8, 5.0), ("t2", 1, 7, -2.0), ("t2", 1, 7, -2.0),
            ("t3", 2, 7, 4.0), ("t3", 3, 7, 4.0)]
    found = P.refunds_due(spark.createDataFrame(rows, P.PAYMENT_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1, 2, 3, 8.0)]


def test_the_typed_scan_keeps_malformed_lines(spark, scratch):
    # Invented payment lines with every fault.
    good = ["t1,5,7,1.5", ",+5,-7,2e1", 't"3,1,2,.5']
    bad = ["t,5,7", "t,5,7,1,9", "t,x,7,1", "t,,7,1", "t,5,7,", "t,5,7,n/a", "t,5,7, 1", "t,5,7,1\r", "t,99999999999,7,1"]
    os.makedirs(os.path.join(scratch, "tree", "late"))
    for name, lines in (("a.csv", good), ("late/b.csv", [*bad, "", "  "])):
        with open(os.path.join(scratch, "tree", name), "w", newline="") as f:
            f.write("\n".join(["TRANSACTION_ID,customer_id,item_id,amount_paid", *lines]) + "\n")
    rows = P.scan_payments(spark, os.path.join(scratch, "tree"))
    kept = rows.where("malformed IS NULL").drop("malformed")
    assert sorted(map(tuple, kept.collect())) == [("", 5, -7, 20.0), ("t\"3", 1, 2, 0.5), ("t1", 5, 7, 1.5)]
    assert sorted(r["malformed"] for r in rows.where("malformed IS NOT NULL").collect()) == sorted(bad)
    lines = P.classify(P.payment_lines(spark, os.path.join(scratch, "tree")))
    assert C.same(C.rows_of_spark(P.typed_payments(lines).drop("file_name", "line_no")), C.rows_of_spark(kept))
