"""DuckDB reference queries for the results of `shelfcast.plans.scoring`."""

from shelfcast.columns import MODEL_INPUTS, request_name
from shelfcast.plans.features_sql import FEATURE_CTES

INPUT_LIST = f"[{', '.join(MODEL_INPUTS)}]"

BOUNDS_CTE = f"""
bounds AS (
    SELECT *, if(input_no <= 4, 300, 200)::DOUBLE AS low,
           if(input_no <= 4, 6000, 500)::DOUBLE AS high
    FROM (SELECT unnest(range(1, 9)) AS input_no, unnest({list(MODEL_INPUTS)}) AS column_name,
                 unnest({list(map(request_name, MODEL_INPUTS))}) AS field_name))"""


def forest_score_sql(model: str, inputs: str) -> str:
    """Build a subquery that scores a feature list as the mean success share of matching leaves."""
    return f"""(
    SELECT avg(success_share) FROM model_leaves AS leaf
    WHERE leaf.model_name = {model} AND len(list_filter(conditions,
        lambda step: ({inputs}[step.input_no] > step.threshold) <> step.above)) = 0)"""


CTES_AFTER_BOUNDS = rf"""
requests AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(received_at)) AS received_time,
           coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
               AS is_object
    FROM score_requests),
entries AS (
    SELECT request_id, channel, unnest(json_keys(payload)) AS field_name,
           unnest(json_extract(payload, '$.*')) AS token,
           generate_subscripts(json_keys(payload), 1) AS place
    FROM requests WHERE is_object),
fields AS (
    SELECT request_id, (rank() OVER (PARTITION BY request_id ORDER BY place))::INT AS field_no,
           field_name,
           CASE WHEN regexp_full_match(token ->> '$', '[[:space:]]*[+-]?\d+[[:space:]]*')
                  OR channel = 'api' AND json_type(token) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (token ->> '$')::DOUBLE END AS field_value,
           trunc(field_value) AS whole_value
    FROM (SELECT request_id, channel, field_name, min(place) AS place,
                 last(token ORDER BY place) AS token
          FROM entries GROUP BY request_id, channel, field_name)),
faults AS (
    SELECT request_id, field_no AS place, field_name,
           CASE WHEN input_no IS NULL THEN 'not_in_cols' WHEN field_value IS NULL THEN 'bad_value'
                WHEN whole_value NOT BETWEEN low AND high THEN 'not_in_range' END AS fault
    FROM fields LEFT JOIN bounds USING (field_name) WHERE fault IS NOT NULL
    UNION ALL
    SELECT request_id, 1e9 + input_no, field_name, 'missing_cols'
    FROM requests JOIN bounds ON is_object ANTI JOIN fields USING (request_id, field_name)),
checked AS (
    SELECT request_id, channel, received_time,
           if(is_object, coalesce(arg_min(fault, place), 'ok'), 'bad_payload') AS status,
           arg_min(field_name, place) AS failed_column
    FROM requests LEFT JOIN faults USING (request_id)
    GROUP BY request_id, channel, received_time, is_object),
accepted AS (
    SELECT request_id, channel, received_time, list(field_value ORDER BY input_no) AS inputs
    FROM checked JOIN fields USING (request_id) JOIN bounds USING (field_name)
    WHERE status = 'ok' GROUP BY ALL),
classes AS (
    SELECT request_id, ({forest_score_sql("'live'", "inputs")} > 0.5)::INT AS prediction FROM accepted),
answers AS (
    SELECT checked.*, prediction,
           CASE status
               WHEN 'ok' THEN if(channel = 'api', prediction::VARCHAR,
                                 if(prediction = 1, 'Success', 'Failure'))
               WHEN 'not_in_range' THEN 'Values entered are not in range, please retrain the model.'
               WHEN 'not_in_cols' THEN 'Not in columns' ELSE status END AS response,
           low AS expected_min, high AS expected_max
    FROM checked LEFT JOIN classes USING (request_id)
         LEFT JOIN bounds ON status = 'not_in_range' AND failed_column = field_name)"""

REQUEST_CTES = f"{BOUNDS_CTE}, {CTES_AFTER_BOUNDS}"

REQUEST_FIELDS = f"WITH {REQUEST_CTES} SELECT * FROM fields"

REQUEST_STATUSES = f"WITH {REQUEST_CTES} SELECT * EXCLUDE (received_time) FROM checked"

API_ANSWERS = f"""
WITH {REQUEST_CTES}
SELECT * EXCLUDE (channel, received_time) FROM answers WHERE channel = 'api'"""

FORM_ANSWERS = f"""
WITH {REQUEST_CTES}
SELECT request_id, status, failed_column, prediction, response FROM answers WHERE channel = 'form'
"""

HISTORY_PREDICTIONS = f"""
SELECT launch_id, score, (score > 0.5)::INT AS prediction,
       if(score > 0.5, 'Success', 'Failure') AS response
FROM (SELECT launch_id, {forest_score_sql("'live'", INPUT_LIST)} AS score FROM launch_history)"""

NEW_LAUNCH_ANSWERS = f"""
WITH {FEATURE_CTES}, {BOUNDS_CTE},
checked AS (
    SELECT item_description, {forest_score_sql("'live'", INPUT_LIST)} AS any_score,
           (SELECT arg_min(column_name, input_no) FROM bounds
            WHERE trunc({INPUT_LIST}[input_no]) NOT BETWEEN low AND high) AS failed_column
    FROM features)
SELECT item_description, if(failed_column IS NULL, 'ok', 'not_in_range') AS status, failed_column,
       CASE WHEN status = 'ok' THEN any_score END AS score,
       CASE WHEN score > 0.5 THEN 'Success' WHEN score <= 0.5 THEN 'Failure' END AS response
FROM checked"""

NEAREST_LAUNCHES = f"""
WITH {FEATURE_CTES},
pairs AS (
    SELECT item_description, launch_id, list_distance(own, past) AS distance, past_success
    FROM (SELECT item_description, {INPUT_LIST} AS own FROM features),
         (SELECT launch_id, {INPUT_LIST} AS past, sales_success AS past_success
          FROM launch_history))
SELECT item_description,
       (row_number() OVER (PARTITION BY item_description ORDER BY distance, launch_id))::INT
           AS match_no,
       launch_id, distance, past_success
FROM pairs QUALIFY match_no <= 5"""
