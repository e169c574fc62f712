"""DuckDB SQL for the passenger feature tables."""

from tabgrove.sources.tables_sql import PASSENGERS_SQL

ENCODED_PASSENGERS_SQL = rf"""
SELECT split, passenger_id, survived, pclass, age, sib_sp, parch, fare, sib_sp + parch + 1 AS family,
    CASE sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS sex,
    CASE embarked WHEN 'C' THEN 1 WHEN 'Q' THEN 3 ELSE 2 END AS embarked,
    coalesce(list_position(['A', 'B', 'C', 'D', 'E'], cabin[1]), -1) AS cabin,
    if(regexp_full_match(token, '[0-9]{{1,18}}'), try_cast(token AS BIGINT), -1) AS ticket_number,
    CASE WHEN dotted = 'Capt.' THEN 1
         WHEN dotted IN ('Col.', 'Major.') THEN 2
         WHEN dotted IN ('Rev.', 'Dr.') THEN 3
         WHEN dotted IN ('Mr.', 'Sir.', 'Don.', 'Jonkheer.') THEN 4
         WHEN dotted IN ('Miss.', 'Mlle.', 'Mme.', 'Ms.', 'Lady.') THEN 6
         WHEN dotted = 'Mrs.' THEN 7
         ELSE 5 END AS title
FROM (
    SELECT *, regexp_extract_all(ticket, '[^[:space:]]+')[-1] AS token,
        regexp_extract(name, ', ([A-Z][^ ]*\.)', 1) AS dotted
    FROM ({PASSENGERS_SQL})
)
"""
ORDINAL_CODES_SQL = f"SELECT split, passenger_id, sex, embarked, cabin, ticket_number, title FROM ({ENCODED_PASSENGERS_SQL})"

PASSENGERS_WITH_NAME_PARTS_SQL = f"""
SELECT *, sib_sp + parch + 1 AS family_size,
    CASE WHEN second_piece = 'Mme' THEN 'Mile'
         WHEN second_piece IN ('Capt', 'Don', 'Major') THEN 'Sir'
         WHEN second_piece IN ('Dona', 'Jonkheer', 'the Countess') THEN 'Lady'
         ELSE nullif(second_piece, '') END AS merged_title,
    CASE WHEN last_piece IN ('Mlle', 'Ms') THEN 'Miss'
         WHEN last_piece = 'Mme' THEN 'Mrs'
         WHEN last_piece IN (
             'Capt', 'Col', 'Don', 'Dona', 'Dr', 'Jonkheer', 'Lady', 'Major', 'Rev', 'Sir', 'the Countess'
         ) THEN 'Rare'
         ELSE nullif(last_piece, '') END AS common_title,
    if(family_size > 3, family_size || surname, NULL) AS family_id
FROM (
    SELECT *, nullif(string_split_regex(name, '[,.]')[1], '') AS surname,
        regexp_replace(string_split_regex(name, '[,.]')[2], ' ', '') AS second_piece,
        string_split(string_split(name, ', ')[-1], '.')[1] AS last_piece
    FROM ({PASSENGERS_SQL})
)
"""
NAME_PARTS_SQL = f"SELECT split, passenger_id, surname, merged_title, common_title FROM ({PASSENGERS_WITH_NAME_PARTS_SQL})"

RARE_FAMILIES_SQL = f"""
SELECT split, family_id, count(*) AS n FROM ({PASSENGERS_WITH_NAME_PARTS_SQL})
WHERE family_id IS NOT NULL GROUP BY split, family_id HAVING n <= 3
"""

TICKET_GROUPS_SQL = f"""
WITH steps AS (
    SELECT split, passenger_id, ticket_number, row_number() OVER w AS sort_position,
        ticket_number - lag(ticket_number, 1, 0) OVER w AS step
    FROM ({ENCODED_PASSENGERS_SQL}) WINDOW w AS (PARTITION BY split ORDER BY ticket_number, passenger_id)
),
numbered AS (
    SELECT * EXCLUDE (step),
        (sum((step NOT IN (0, 1))::INT) OVER (PARTITION BY split ORDER BY sort_position))::BIGINT AS ticket_group
    FROM steps
)
SELECT *, count(*) OVER (PARTITION BY split, ticket_group) AS group_size FROM numbered
"""

NUMERIC_FEATURES_AND_TICKETS_SQL = f"""
SELECT split, passenger_id, survived, pclass, sex, title, embarked, family,
    coalesce(p.age, avg(p.age) OVER (PARTITION BY split, title)) AS age,
    coalesce(
        nullif(p.fare, 0), if(family IS NULL, NULL, median(nullif(p.fare, 0)) OVER (PARTITION BY split, family))
    ) AS fare,
    cabin, if(p.age < 18, 1, 0) AS child, if(family = 1, 1, 0) AS single, if(family < 4, 1, 0) AS small_fam,
    if(family >= 4, 1, 0) AS large_fam, p.ticket_number, ticket_group, group_size
FROM ({ENCODED_PASSENGERS_SQL}) p JOIN ({TICKET_GROUPS_SQL}) USING (split, passenger_id)
"""
NUMERIC_FEATURES_SQL = (
    f"SELECT * EXCLUDE (ticket_number) FROM ({NUMERIC_FEATURES_AND_TICKETS_SQL})"
)

BINNED_FEATURES_SQL = f"""
SELECT split, passenger_id, survived, pclass, sex, family_size,
    CASE WHEN paid > -1 AND paid <= 10 THEN '<10' WHEN paid > 10 AND paid <= 20 THEN '10-20'
         WHEN paid > 20 AND paid <= 30 THEN '20-30' WHEN paid > 30 AND paid <= 600 THEN '30+' END AS fare_band,
    if(age < 8, 1, 0) AS child, merged_title AS title,
    if(count(family_id) OVER (PARTITION BY split, family_id) > 3, family_id, 'Small') AS family_id
FROM (SELECT *, coalesce(fare, avg(fare) OVER (PARTITION BY split)) AS paid FROM ({PASSENGERS_WITH_NAME_PARTS_SQL}))
"""

# The columns of the categorical feature table that do not depend on imputed ages.
CLEANED_PASSENGERS_SQL = f"""
SELECT split, passenger_id, survived, pclass, sex, surname, common_title AS title, family_size,
    surname || '_' || family_size AS family,
    CASE WHEN family_size = 1 THEN 'single' WHEN family_size <= 4 THEN 'small' WHEN family_size > 4 THEN 'large' END
        AS family_band,
    if(family_size = 1, 1, 0) AS alone, cabin[1] AS deck, port AS embarked,
    coalesce(fare, if(pclass IS NULL, NULL, median(fare) OVER (PARTITION BY pclass, port))) AS fare
FROM (SELECT *, coalesce(embarked, 'C') AS port FROM ({PASSENGERS_WITH_NAME_PARTS_SQL}))
"""
