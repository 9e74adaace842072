"""How well the billing service answers its requests."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.sources import Tables

# The service's endpoints; a part with a colon stands for any one path segment.
ENDPOINTS = ("POST /webhooks/stripe", "POST /billing/checkout", "POST /billing/portal", "GET /billing/plans", "GET /billing/plans/:planId",
             "GET /billing/session/:sessionId", "GET /billing/subscription/:subscriptionId", "GET /billing/config", "GET /health")


def endpoint_of(method: Column, path: Column) -> Column:
    """The endpoint that a request is for; letter case, one last slash and the query don't matter."""
    plain = F.lower(F.regexp_replace(F.substring_index(path, "?", 1), "/$", ""))
    found = F.lit("other")
    for endpoint in ENDPOINTS:
        verb, template = endpoint.split(" ")
        pattern = "/".join("[^/]+" if part.startswith(":") else re.escape(part.lower()) for part in template.split("/"))
        found = F.when((method == verb) & plain.rlike(rf"\A{pattern}\z"), endpoint).otherwise(found)
    return found


def service_levels(t: Tables) -> DataFrame:
    """Requests, errors and response times for each day and endpoint.

    A response time is the smallest that the given share of requests doesn't exceed.
    """
    status = F.col("status")
    return (t.request_log.groupBy(F.to_date("ts").alias("day"), endpoint_of(F.col("method"), F.col("path")).alias("endpoint"))
            .agg(F.count("*").alias("requests"), F.count_if(status.between(400, 499)).alias("client_errors"),
                 F.count_if(status >= 500).alias("server_errors"),
                 (100.0 * F.count_if(status < 400) / F.count("*")).alias("success_percent"),
                 *(F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY latency_ms) AS INT)").alias(name)
                   for share, name in ((0.5, "p50_ms"), (0.95, "p95_ms")))))


SERVICE_LEVELS_SQL = r"""
WITH r AS (SELECT ts::DATE AS day, method, status, latency_ms, lower(regexp_replace(split_part(path, '?', 1), '/$', '')) AS p FROM request_log),
e AS (SELECT *, CASE
        WHEN method = 'POST' AND p IN ('/webhooks/stripe', '/billing/checkout', '/billing/portal') THEN 'POST ' || p
        WHEN method = 'GET' AND p IN ('/billing/plans', '/billing/config', '/health') THEN 'GET ' || p
        WHEN method = 'GET' AND regexp_full_match(p, '/billing/plans/[^/]+') THEN 'GET /billing/plans/:planId'
        WHEN method = 'GET' AND regexp_full_match(p, '/billing/session/[^/]+') THEN 'GET /billing/session/:sessionId'
        WHEN method = 'GET' AND regexp_full_match(p, '/billing/subscription/[^/]+') THEN 'GET /billing/subscription/:subscriptionId'
        ELSE 'other' END AS endpoint FROM r),
c AS (SELECT *, cume_dist() OVER (PARTITION BY day, endpoint ORDER BY latency_ms) AS share FROM e)
SELECT day, endpoint, count(*) AS requests, count_if(status BETWEEN 400 AND 499) AS client_errors, count_if(status >= 500) AS server_errors,
       100.0::DOUBLE * count_if(status < 400) / count(*) AS success_percent,
       min(latency_ms) FILTER (share >= 0.5) AS p50_ms, min(latency_ms) FILTER (share >= 0.95) AS p95_ms
FROM c GROUP BY day, endpoint
"""
