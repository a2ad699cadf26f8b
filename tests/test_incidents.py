"""Incidents against a direct enumeration of overlapping alerts."""

from __future__ import annotations

import random

from tests.fixtures import at
from vigil.operators.alerts import rule_alerts, window_values
from vigil.plans import rule_queries


def enumerated(alerts, matches):
    """Alerts joined one by one in order of time, with the matches inside each incident counted."""
    found = []
    for key in {(a["warnRuleId"], tuple(a["groupKey"])) for a in alerts}:
        mine = sorted((a for a in alerts if (a["warnRuleId"], tuple(a["groupKey"])) == key), key=lambda a: a["startTime"])
        groups = []
        for a in mine:
            if groups and a["startTime"] <= max(b["endTime"] for b in groups[-1]):
                groups[-1].append(a)
            else:
                groups.append([a])
        times = [m["startTime"].replace(microsecond=0) for m in matches if (m["ruleId"], tuple(m["groupKey"])) == key]
        for g in groups:
            start, end = g[0]["startTime"], max(a["endTime"] for a in g)
            found.append((*key, start, end, len(g), sum(start <= t <= end for t in times), max(a["value"] for a in g)))
    return sorted(found, key=repr)


def test_every_stored_alert_is_in_one_incident(spark, small):
    incidents = rule_queries.alert_incidents(spark, small)
    assert incidents.groupBy().sum("alerts").first()[0] == rule_queries.rule_alerts(spark, small).count()
