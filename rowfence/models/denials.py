"""Predict the probability that a request is denied, so unexpected successes can be reviewed.

The base rate is the denial rate of the request's action, computed separately for entitled and
unentitled actors. A regularized logistic regression then adjusts those odds using context features.
Requests are pre-aggregated by feature combination, so training iterates over a small table rather
than the full audit log.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowfence.access.policy import AccessPolicy
from rowfence.access.probe import ACTIVITY, GrantLookup
from rowfence.functions.sqltext import quote_timestamp
from rowfence.operators.joins import Lookup, join_lookup
from rowfence.operators.materialize import checkpointed, written
from rowfence.schemas import STATUS_DENIED

# Features available before the request's outcome is known.
CONTEXT_FEATURES = {
    "at_night": "hour(event_time) < 6",
    "at_weekend": "weekday(CAST(event_time AS DATE)) >= 5",
    "without_address": "source_ip IS NULL",
    "without_actor": "actor_name IS NULL",
    "account_level": "coalesce(workspace_id, 0) = 0",
}
_REQUEST_TYPE_KEYS = ["action_name", "entitled"]
_FEATURES = [
    f"DOUBLE({entitlement} AND {context_feature})"
    for entitlement in ("entitled", "NOT entitled")
    for context_feature in ("true", *CONTEXT_FEATURES)
]
_MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class DenialModel:
    """Logistic model: `base_log_odds` per action and entitlement, and a coefficient per feature."""

    base_rates: Lookup
    corrections: list[float]

    @classmethod
    def fit(cls, requests: DataFrame) -> DenialModel:
        request_counts, metrics = checkpointed(
            requests.groupBy(*_REQUEST_TYPE_KEYS, *CONTEXT_FEATURES).agg(
                expr("count(1) AS events"), expr("count_if(denied) AS denials")
            ),
            denials="sum(denials)",
            others="sum(events - denials)",
            rates_differ="min(denials / events) < max(denials / events)",
        )
        odds = "(sum(denials) + 1) / (sum(events - denials) + 1)"
        base_rates = Lookup.of(
            request_counts.groupBy(*_REQUEST_TYPE_KEYS).agg(
                expr(f"ln({odds}) AS base_log_odds")
            )
        )
        if not metrics["rates_differ"]:
            return cls(base_rates, [0.0] * len(_FEATURES))

        training_data = base_rates.join(request_counts, _REQUEST_TYPE_KEYS).select(
            array_to_vector(expr(f"array({', '.join(_FEATURES)})")).alias("features"),
            expr("denials / events AS label"),
            "events",
            "base_log_odds",
        )
        # Spark averages the loss, so this penalty approximates a standard normal prior per weight.
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="events",
            offsetCol="base_log_odds",
            fitIntercept=False,
            regParam=1 / metrics["denials"] + 1 / metrics["others"],
            tol=1e-3,
        )
        return cls(
            base_rates, regression.fit(training_data).coefficients.toArray().tolist()
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Add `denial_probability`. Unseen request types default to base log-odds of zero."""
        terms = [
            f"{weight!r}D * {feature}"
            for weight, feature in zip(self.corrections, _FEATURES)
        ]
        log_odds = " + ".join(["coalesce(base_log_odds, 0)", *terms])
        clipped_log_odds = (
            f"greatest(least({log_odds}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})"
        )
        with_base_rates = self.base_rates.join(requests, _REQUEST_TYPE_KEYS, "left")
        return with_base_rates.selectExpr(
            *requests.columns,
            f"1 / (1 + exp(-{clipped_log_odds})) AS denial_probability",
        )


def extract_request_features(audit_log: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Return deduplicated completed requests with their type, features and `denied` label."""
    completed = audit_log.filter("status_code IS NOT NULL").selectExpr(
        *ACTIVITY,
        "event_id",
        "event_time",
        "action_name",
        *(f"{predicate} AS {name}" for name, predicate in CONTEXT_FEATURES.items()),
        f"status_code = {STATUS_DENIED} AS denied",
    )
    requests, _ = written(completed.distinct())
    covered = GrantLookup.of(policy).covering(
        requests.select(*ACTIVITY).dropna().distinct()
    )
    entitled = covered.selectExpr(*ACTIVITY, "true AS entitled").distinct()
    enriched = join_lookup(requests, entitled, ACTIVITY, "left")
    return enriched.fillna(False, "entitled").drop(*ACTIVITY)


def predict_denials(
    audit_log: DataFrame, policy: AccessPolicy, train_before: datetime
) -> DataFrame:
    """Train on requests before `train_before` and score those at or after it."""
    requests = extract_request_features(audit_log, policy)
    is_train = f"event_time < {quote_timestamp(train_before)}"
    scored = DenialModel.fit(requests.filter(is_train)).score(
        requests.filter(f"NOT {is_train}")
    )
    return scored.select("event_id", "denied", "denial_probability")
