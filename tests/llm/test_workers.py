"""Corpus operators on Python workers that do not have this package."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

JOB = """
import os, sys
sys.path.insert(0, sys.argv[1])  # for this process only
from pyspark.sql import SparkSession
from tidepool.llm.huffman import token_file_summary
from tidepool.llm.packing import pack
from tidepool.llm.quality import text_statistics
from tidepool.llm.simhash import near_duplicates

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[2]).config("spark.sql.shuffle.partitions", "2").getOrCreate())
docs = spark.createDataFrame([(1, "the tide comes in"), (2, "the tide comes in"), (3, None)], "doc_id bigint, text string")
tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
found = [text_statistics(docs), near_duplicates(docs), pack(docs, tokenizer), token_file_summary(docs, tokenizer, 2)]
print("rows", *[len(df.collect()) for df in found])
"""


def test_operators_run_where_the_package_is_missing(scratch):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", JOB, ROOT, scratch], cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
    assert "rows 3 3 3 3" in done.stdout, done.stderr[-3000:]
