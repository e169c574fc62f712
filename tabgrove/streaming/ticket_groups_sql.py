"""DuckDB SQL for the output of the ticket group stream after all input is processed."""

from tabgrove.plans.passengers.features_sql import TICKET_GROUPS_SQL

TICKET_RUNS_SQL = f"""
SELECT min(ticket_number) AS first_number, max(ticket_number) AS last_number, count(*) AS group_size,
    count(*) FILTER (survived = 1) AS n_survived
FROM ({TICKET_GROUPS_SQL}) JOIN passenger_train USING (passenger_id) WHERE split = 'train' GROUP BY ticket_group
"""
