"""Temporary views that let members explore the results with ad hoc SQL."""

from pistelake.plans.facts import bouts, flatten
from pistelake.plans.facts.entries import entry_facts
from pistelake.plans.reports.recording import unrecorded_results
from pistelake.plans.reports.wins import most_wins
from pistelake.sources.inputs import SilverTables
from pistelake.sources.lake import BRONZE_TABLE, Lake

# Example member query: event, placing and unrecorded result counts, plus the top winner, for each event type.
EVENT_TYPE_OVERVIEW_SQL = """
WITH figures AS (
    SELECT short_desc AS event, count(*) AS events, 0 AS placings, 0 AS unrecorded, NULL AS leader
    FROM events_silver GROUP BY short_desc
    UNION ALL
    SELECT short_desc, 0, count(list_pos), 0, NULL
    FROM placings JOIN events_silver USING (event_key) GROUP BY short_desc
    UNION ALL
    SELECT short_desc, 0, 0, count(*), NULL
    FROM unrecorded_results GROUP BY short_desc
    UNION ALL
    SELECT event, 0, 0, 0, min(struct(-tourns_won AS rank, name, tourns_won))
    FROM most_wins WHERE name <> '' GROUP BY event
)
SELECT event, sum(events) AS events, sum(placings) AS placings, sum(unrecorded) AS unrecorded,
       min(leader).name AS leader, min(leader).tourns_won AS leader_wins
FROM figures GROUP BY event ORDER BY events DESC, event
"""


def publish_views(silver: SilverTables, lake: Lake | None = None) -> list[str]:
    """Register views for the silver and flattened tables, both reports and the optional ``lake``; return their names.

    The views are not materialized, so predicate pushdown and column pruning still apply to the underlying files.
    """
    views = {
        "competitions_silver": silver.competitions,
        "events_silver": silver.events,
        "results_silver": silver.results,
        "placings": flatten.explode_placings(silver.results),
        "poule_cells": flatten.poule_cells(silver.results),
        "poule_standings": flatten.poule_standings(silver.results),
        "tableau_lines": flatten.tableau_lines(silver.results),
        "entries": entry_facts(silver),
        "bouts": bouts.bout_facts(silver),
        "most_wins": most_wins(silver),
        "unrecorded_results": unrecorded_results(silver),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    if lake is not None:
        views[BRONZE_TABLE] = lake.register()
    return list(views)
