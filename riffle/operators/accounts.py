"""Accounts: sign-ups, logins, name lookups and (id, name) verification as batch jobs.

Usernames compare exactly: case, surrounding spaces and Unicode are never
normalised. New account ids continue from the largest existing id in
request order; the numbering is computed in parallel (see
``riffle.functions.ordinal``), not in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.functions.ordinal import with_ordinal

SIGNED_UP = 1
LOGGED_IN = 2


def _accounts_by_name(users: DataFrame) -> DataFrame:
    """One account per exact username (the smallest id if a name were ever stored twice)."""
    return users.groupBy("username").agg(
        F.min_by(F.struct("id", "is_admin"), "id").alias("_acct")
    ).select("username", F.col("_acct.id").alias("user_id"), F.col("_acct.is_admin").alias("is_admin"))


def register_users(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new user table, code-1 events) from the ``register`` requests.

    A request succeeds when its name is not taken and no earlier request
    registered it; successes get ids ``max(id) + 1, + 2, ...`` by request id.
    """
    regs = requests.where(F.col("kind") == "register").select("request_id", "username", "ts")
    first = Window.partitionBy("username").orderBy("request_id")
    fresh = (
        regs.join(users.select("username"), "username", "left_anti")
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") == 1)
        .drop("_r")
    )
    top = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    numbered = with_ordinal(fresh, [F.col("request_id").asc()], name="_n")
    created = numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_max") + F.col("_n")).cast("bigint").alias("id"),
        "username",
        F.lit(False).alias("is_admin"),
        "request_id",
        "ts",
    )
    new_users = users.select("id", "username", "is_admin").unionByName(created.drop("request_id", "ts"))
    return new_users, _events(created.withColumnRenamed("id", "user_id"), SIGNED_UP, "sign_up")


def record_logins(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per login request with the resolved account, code-2 events of the successes)."""
    logins = requests.where(F.col("kind") == "login").select("request_id", "username", "ts")
    resolved = logins.join(_accounts_by_name(users), "username", "left").select(
        "request_id",
        "user_id",
        F.coalesce(F.col("is_admin"), F.lit(False)).alias("is_admin"),
        F.col("user_id").isNotNull().alias("ok"),
        "ts",
    )
    return resolved.drop("ts"), _events(resolved.where("ok"), LOGGED_IN, "login")


def _events(accounts: DataFrame, code: int, source: str) -> DataFrame:
    """One event per row, naming the request that caused it."""
    none = F.lit(None).cast("string")
    return accounts.select(
        "user_id", F.lit(code).alias("event_id"), none.alias("track_id"), none.alias("recommendation_type"),
        F.col("ts").alias("event_timestamp"), F.lit(source).alias("source"), F.col("request_id").alias("source_seq"),
    )


def lookup_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Each distinct requested username that names an account, with its id and admin flag."""
    names = requests.select("username").distinct()
    return names.join(_accounts_by_name(users), "username").select("username", "user_id", "is_admin")


def verify_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Whether each claimed (id, name) pair names an account, and its admin flag."""
    claims = requests.where(F.col("kind") == "verify").select("request_id", "user_id", "username")
    stored = users.select(
        F.col("id").alias("user_id"), F.col("username").alias("_stored"), F.col("is_admin").alias("_admin")
    )
    valid = F.coalesce(F.col("_stored") == F.col("username"), F.lit(False))
    return claims.join(stored, "user_id", "left").select(
        "request_id",
        "user_id",
        "username",
        valid.alias("is_valid"),
        (valid & F.coalesce(F.col("_admin"), F.lit(False))).alias("is_admin"),
    )
