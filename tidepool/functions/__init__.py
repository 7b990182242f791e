"""Column expressions shared by the jobs. Everything here stays inside the JVM."""

from tidepool.functions.text import (
    ascii_words,
    jvm_split,
    jvm_tokens,
    trim_control,
)
from tidepool.functions.parse import (
    decimal_text,
    is_decimal_text,
    is_int_text,
    strict_int,
)
from tidepool.functions.format import java_double_text, tuple_line
from tidepool.functions.time import (
    epoch_ms_bucket,
    ms_to_timestamp,
    timestamp_bucket,
)

__all__ = [
    "ascii_words", "jvm_split", "jvm_tokens", "trim_control",
    "decimal_text", "is_decimal_text", "is_int_text", "strict_int",
    "java_double_text", "tuple_line",
    "epoch_ms_bucket", "ms_to_timestamp", "timestamp_bucket",
]
