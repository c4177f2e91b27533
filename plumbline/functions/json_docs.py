"""Lenient JSON reading of notification bodies and stored report documents.

Bodies are parsed with Spark's JSON reader, which accepts the bare NaN,
Infinity and -Infinity tokens that stored report documents can contain.  A body
counts as parsed only when it is one complete JSON object; partial
results of truncated bodies are discarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}

EVENT_SCHEMA = (
    "Records array<struct<eventVersion:string,eventSource:string,eventTime:string,eventName:string,"
    "s3:struct<bucket:struct<name:string>,object:struct<key:string,size:bigint,eTag:string,"
    "versionId:string,sequencer:string>>>>"
)

REPORT_SCHEMA = (
    "numeric_stats array<struct<column:string,null_count:bigint,mean:double,stddev:double,"
    "min:double,max:double,median:double,skew:double,kurtosis:double>>, "
    "text_stats array<struct<column:string,null_count:bigint,distinct_count:bigint,"
    "min_length:int,max_length:int,most_occurred:string>>, "
    "summary struct<rows:bigint,columns:int,duplicates:struct<total_duplicates:bigint,"
    "duplicate_percentage:double>,missing:struct<total_missing_cells:bigint,missing_percentage:double>>, "
    "outliers array<struct<column:string,num_outliers:bigint,min_outlier:double,max_outlier:double>>, "
    "job_info struct<run_id:string,file_name:string,s3_path:string,processed_at:string>"
)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object (NaN tokens allowed)."""
    probe = F.from_json(text, "_corrupt_record string", _OPTIONS)
    return text.isNotNull() & probe.isNotNull() & probe["_corrupt_record"].isNull()


def parse(text: Column, schema: str) -> Column:
    """The fields of ``schema`` from a JSON object, or NULL when the text is not one."""
    return F.when(is_json_object(text), F.from_json(text, schema, _OPTIONS))


def parse_event(body: Column) -> Column:
    return parse(body, EVENT_SCHEMA)


def parse_report(body: Column) -> Column:
    return parse(body, REPORT_SCHEMA)
