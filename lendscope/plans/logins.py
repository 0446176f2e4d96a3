"""Clean login log: every login once, with a valid IP address; the others are quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.stores import insert_new_keys
from lendscope.session import store_dir
from lendscope.sources.tables import Tables

_NUMBER = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"({_NUMBER}\.){{3}}{_NUMBER}"
_GROUPS = "[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*"
COLUMNS = ["id", "user_id", "mobile_no", "ip", "device", "updated_at"]


def ip_version(ip: str) -> Column:
    """4 or 6 for a valid IP address in standard text form, else null.

    An IPv6 address has eight groups, or up to seven and one ``::`` in place
    of the rest; its last two may be written as an IPv4 address.
    """
    groups = F.regexp_replace(F.col(ip), rf":{_IPV4}\z", ":0:0")
    count = F.regexp_count(groups, F.lit("[0-9A-Fa-f]+"))
    full = groups.rlike(rf"\A{_GROUPS}\z") & (count == 8)
    shortened = groups.rlike(rf"\A({_GROUPS})?::({_GROUPS})?\z") & (count <= 7)
    return F.when(F.col(ip).rlike(rf"\A{_IPV4}\z"), 4).when(full | shortened, 6).cast("int")


def checked_logins(login_log: DataFrame) -> DataFrame:
    """Each login once (rows with equal id are copies), with ip_version; null where the address is invalid."""
    return login_log.select(*COLUMNS).dropDuplicates(["id"]).withColumn("ip_version", ip_version("ip"))


def run_login_log_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add logins with an invalid address to the quarantine table, each id once, and return the valid ones."""
    logins = checked_logins(Tables(spark, source_dir).login_log)
    invalid = logins.where(F.col("ip_version").isNull()).select(*COLUMNS)
    insert_new_keys(spark, invalid, store_dir(spark, source_dir, "login_quarantine"), ["id"])
    return logins.where(F.col("ip_version").isNotNull())
