"""Account jobs over a folder of raw tables: sign-ups, logins, lookups and verification."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import accounts
from riffle.plans.feedback import sources
from riffle.sources import storage
from riffle.sources.events import EventLog
from riffle.sources.tables import Tables


def register_users(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """New user table after the sign-up requests; writes it and the sign-up events."""
    t = Tables(spark, folder)
    out_dir = out_dir or storage.new_run_dir(spark, "accounts")
    users, events = accounts.register_users(t.app_users, t.auth_requests)
    user_dir = posixpath.join(out_dir, "users")
    label = storage.batch_label(user_dir, t.app_users, t.auth_requests)
    path = storage.write_version(users, user_dir, label)
    log = EventLog(spark, posixpath.join(out_dir, "sign_up_events"))
    log.record(storage.stored(events, "sign-ups"), _requests(t, "register", "sign_up"))
    return spark.read.parquet(path)


def record_logins(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Resolved login requests; the login events of the successes are appended to the log."""
    t = Tables(spark, folder)
    out_dir = out_dir or storage.new_run_dir(spark, "accounts")
    resolved, events = accounts.record_logins(t.app_users, t.auth_requests)
    log = EventLog(spark, posixpath.join(out_dir, "login_events"))
    log.record(storage.stored(events, "logins"), _requests(t, "login", "login"))
    return resolved


def _requests(tables: Tables, kind: str, source: str) -> DataFrame:
    return sources(tables.auth_requests.where(F.col("kind") == kind), source, "request_id")


def lookup_users(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return accounts.lookup_users(t.app_users, t.auth_requests)


def verify_users(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return accounts.verify_users(t.app_users, t.auth_requests)


# DuckDB/ANSI SQL statements of the same results, used to check the DataFrame jobs.
REGISTERED_USERS_SQL = """
WITH regs AS (
  SELECT request_id, username,
         row_number() OVER (PARTITION BY username ORDER BY request_id) AS k
  FROM auth_requests WHERE kind = 'register'),
ok AS (SELECT request_id, username FROM regs
       WHERE k = 1 AND username NOT IN (SELECT username FROM app_users))
SELECT id, username, is_admin FROM app_users
UNION ALL
SELECT (SELECT max(id) FROM app_users) + row_number() OVER (ORDER BY request_id) AS id,
       username, false AS is_admin
FROM ok
"""

LOGIN_RESULTS_SQL = """
SELECT r.request_id, u.id AS user_id, coalesce(u.is_admin, false) AS is_admin, u.id IS NOT NULL AS ok
FROM auth_requests r LEFT JOIN app_users u ON u.username = r.username
WHERE r.kind = 'login'
"""

USER_LOOKUP_SQL = """
SELECT DISTINCT r.username, u.id AS user_id, u.is_admin
FROM auth_requests r JOIN app_users u ON u.username = r.username
"""

VERIFIED_CLAIMS_SQL = """
SELECT r.request_id, r.user_id, r.username,
       coalesce(u.username = r.username, false) AS is_valid,
       coalesce(u.username = r.username, false) AND coalesce(u.is_admin, false) AS is_admin
FROM auth_requests r LEFT JOIN app_users u ON u.id = r.user_id
WHERE r.kind = 'verify'
"""
