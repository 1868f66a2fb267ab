"""Reference DuckDB SQL for the exact analyses. Tests compare the Spark job output against these queries.

The queries use standard window functions and row-level joins, so they independently verify the window
slicing, salting and pre-aggregation in the Spark jobs.
"""

_LATEST_SCAN_TIME = "(SELECT max(last_updated) FROM delivery_status)"

_ORDER_DAYS = """
SELECT shipment_id, min(order_date)::DATE AS order_day FROM shipment_metadata
WHERE order_date IS NOT NULL GROUP BY shipment_id
"""

LATEST_STATUS = """
SELECT DISTINCT ON (shipment_id) shipment_id, current_status, current_country, current_address, last_updated,
    current_status IS DISTINCT FROM 'delivered' AS is_active
FROM delivery_status WHERE shipment_id IS NOT NULL
ORDER BY last_updated DESC NULLS LAST, current_status, current_country, current_address
"""

STATUS_PERIODS = """
WITH scans AS (
    SELECT shipment_id, last_updated, min(current_status) AS status FROM delivery_status
    WHERE shipment_id IS NOT NULL AND last_updated IS NOT NULL AND current_status IS NOT NULL GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY last_updated)
            - row_number() OVER (PARTITION BY shipment_id, status ORDER BY last_updated) AS island
    FROM scans),
periods AS (
    SELECT shipment_id, status, min(last_updated) AS started_at, count(*) AS scans
    FROM islands GROUP BY shipment_id, status, island)
SELECT shipment_id, (row_number() OVER in_order)::INTEGER AS period_no, status AS current_status, started_at,
    lead(started_at) OVER in_order AS ended_at, scans
FROM periods WINDOW in_order AS (PARTITION BY shipment_id ORDER BY started_at)
"""

STATUS_TRANSITIONS = """
WITH scans AS (
    SELECT DISTINCT shipment_id, last_updated, current_status FROM delivery_status
    WHERE shipment_id IS NOT NULL AND last_updated IS NOT NULL AND current_status IS NOT NULL),
steps AS (
    SELECT shipment_id, lag(current_status) OVER in_order AS from_status, current_status AS to_status,
        date_diff('microsecond', lag(last_updated) OVER in_order, last_updated) / 3.6e9 AS hours
    FROM scans WINDOW in_order AS (PARTITION BY shipment_id ORDER BY last_updated, current_status))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT shipment_id) AS n_shipments,
    avg(hours) AS avg_hours, max(hours) AS max_hours
FROM steps WHERE from_status IS NOT NULL GROUP BY ALL
"""

OVERDUE_SHIPMENTS = f"""
SELECT shipment_id, max(estimated_delivery_date)::DATE AS due_date,
    ({_LATEST_SCAN_TIME}::DATE - max(estimated_delivery_date)::DATE)::INTEGER AS days_overdue, max(last_updated) AS last_seen,
    min(customer_id) AS customer_id, max(insurance_coverage) AS insured_value
FROM delivery_status LEFT JOIN shipments USING (shipment_id)
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
HAVING count(*) FILTER (current_status = 'delivered') = 0 AND due_date < {_LATEST_SCAN_TIME}::DATE
"""

DAILY_BACKLOG = """
WITH lives AS (
    SELECT min(last_updated)::DATE AS opens, (min(last_updated) FILTER (current_status = 'delivered'))::DATE AS closes
    FROM delivery_status WHERE shipment_id IS NOT NULL AND last_updated IS NOT NULL GROUP BY shipment_id),
days AS (
    SELECT unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM lives)
SELECT calendar_day,
    (SELECT count(*) FROM lives WHERE opens = calendar_day) AS opened,
    (SELECT count(*) FROM lives WHERE closes = calendar_day) AS closed,
    (SELECT count(*) FROM lives WHERE opens <= calendar_day AND ifnull(closes > calendar_day, true)) AS open_at_end
FROM days
"""

ESTIMATE_REVISIONS = """
WITH estimates AS (
    SELECT shipment_id, last_updated, max(estimated_delivery_date::DATE) AS estimate FROM delivery_status
    WHERE shipment_id IS NOT NULL AND last_updated IS NOT NULL AND estimated_delivery_date IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, estimate <> lag(estimate) OVER (PARTITION BY shipment_id ORDER BY last_updated) AS revised
    FROM estimates)
SELECT shipment_id, count(*) FILTER (revised) AS revisions, arg_min(estimate, last_updated) AS first_estimate,
    arg_max(estimate, last_updated) AS last_estimate, (last_estimate - first_estimate)::INTEGER AS slip_days,
    max(last_updated) FILTER (revised) AS last_revised_at
FROM compared GROUP BY shipment_id HAVING revisions > 0
"""

COLD_CHAIN_EXPOSURE = f"""
SELECT shipment_id, count(*) AS delay_periods,
    sum(date_diff('microsecond', started_at, ifnull(ended_at, {_LATEST_SCAN_TIME}))) / 3.6e9 AS delayed_hours,
    bool_or(ended_at IS NULL) AS still_delayed,
    (SELECT max(insurance_coverage) FROM shipments AS s WHERE s.shipment_id = p.shipment_id) AS insured_value
FROM ({STATUS_PERIODS}) AS p
WHERE current_status = 'delayed'
  AND shipment_id IN (SELECT shipment_id FROM shipments WHERE temperature_sensitivity = 'sensitive')
GROUP BY shipment_id
"""

ORDER_FULFILMENT = """
WITH parts AS (
    SELECT order_id, shipment_id, bool_or(current_status = 'delivered') AS arrived,
        min(last_updated) FILTER (current_status = 'delivered') AS arrived_at
    FROM shipments LEFT JOIN delivery_status USING (shipment_id)
    WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL GROUP BY ALL)
SELECT order_id, count(*) AS n_shipments, count(*) FILTER (arrived) AS delivered,
    min(arrived_at) AS first_delivered_at, if(delivered = n_shipments, max(arrived_at), NULL) AS completed_at,
    date_diff('microsecond', first_delivered_at, completed_at) / 3.6e9 AS split_hours
FROM parts GROUP BY order_id
"""

DELAY_HOTSPOTS = """
SELECT current_country AS country, current_postal_code AS postal_code, count(DISTINCT shipment_id) AS n_shipments,
    count(DISTINCT shipment_id) FILTER (current_status = 'delayed') AS delayed,
    count(DISTINCT shipment_id) FILTER (current_status = 'delayed' AND delay_reason = 'weather') AS weather,
    count(DISTINCT shipment_id) FILTER (current_status = 'delayed' AND delay_reason = 'customs') AS customs,
    count(DISTINCT shipment_id) FILTER (current_status = 'delayed' AND delay_reason = 'traffic') AS traffic,
    100e0 * delayed / n_shipments AS delayed_percentage
FROM delivery_status
WHERE shipment_id IS NOT NULL AND current_country IS NOT NULL AND current_postal_code IS NOT NULL
GROUP BY current_country, current_postal_code
"""

LANE_PERFORMANCE = """
WITH outcomes AS (
    SELECT origin_country, destination_country, transport_mode, shipment_id,
        max(actual_delivery_date::DATE - estimated_delivery_date::DATE) AS days_late
    FROM shipments LEFT JOIN delivery_status USING (shipment_id) WHERE shipment_id IS NOT NULL GROUP BY ALL)
SELECT origin_country, destination_country, transport_mode, count(*) AS n_shipments, count(days_late) AS finished,
    count(*) FILTER (days_late > 0) AS late, 100e0 * (finished - late) / nullif(finished, 0) AS on_time_percentage,
    avg(days_late) FILTER (days_late > 0) AS avg_days_late
FROM outcomes GROUP BY origin_country, destination_country, transport_mode
"""

AGENT_SCORECARD = """
WITH outcomes AS (
    SELECT delivery_agent_id, shipment_id, bool_or(current_status = 'delivered') AS was_delivered,
        bool_or(actual_delivery_date > estimated_delivery_date) AS was_late,
        max(delivery_attempts) AS attempts, max(delivery_penalty) AS penalty
    FROM (SELECT DISTINCT delivery_agent_id, shipment_id FROM shipment_metadata)
    LEFT JOIN delivery_status USING (shipment_id)
    WHERE delivery_agent_id IS NOT NULL AND shipment_id IS NOT NULL GROUP BY ALL)
SELECT delivery_agent_id, count(*) AS n_shipments, count(*) FILTER (was_delivered) AS delivered,
    count(*) FILTER (was_late) AS late, avg(attempts) AS avg_attempts, ifnull(sum(penalty), 0) AS total_penalty
FROM outcomes GROUP BY delivery_agent_id
"""

WAREHOUSE_LEAD_TIMES = """
WITH leads AS (
    SELECT warehouse_id, shipment_id, min(shipment_created_date)::DATE - min(order_date)::DATE AS days
    FROM shipment_metadata WHERE warehouse_id IS NOT NULL AND shipment_id IS NOT NULL GROUP BY ALL)
SELECT warehouse_id, count(*) AS n_shipments, count(*) FILTER (days < 0) AS negative_leads,
    avg(days) FILTER (days >= 0) AS avg_days, quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days,
    quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days
FROM leads WHERE days IS NOT NULL GROUP BY warehouse_id
"""

WAREHOUSE_VOLUME_SPIKES = """
WITH volumes AS (
    SELECT warehouse_id, order_date::DATE AS order_day, count(DISTINCT shipment_id) AS volume FROM shipment_metadata
    WHERE warehouse_id IS NOT NULL AND shipment_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT v.*, ifnull(sum(earlier.volume), 0) / 28e0 AS trailing_mean,
    v.volume >= 5 AND v.volume > 2 * trailing_mean AS is_spike
FROM volumes AS v
LEFT JOIN volumes AS earlier
  ON earlier.warehouse_id = v.warehouse_id AND v.order_day - earlier.order_day BETWEEN 1 AND 28
GROUP BY v.warehouse_id, v.order_day, v.volume
"""

SHIPMENT_SUMMARY = """
WITH bookings AS (
    SELECT DISTINCT ON (shipment_id) shipment_id, customer_id, revenue_generated, shipment_cost
    FROM shipments WHERE shipment_id IS NOT NULL ORDER BY customer_id, revenue_generated, shipment_cost),
regions AS (SELECT customer_id, min(customer_region) AS customer_region FROM customers GROUP BY ALL),
orders AS (
    SELECT shipment_id, min(order_date)::DATE AS order_day, count(DISTINCT vehicle_id) AS fleet
    FROM shipment_metadata GROUP BY ALL),
journeys AS (
    SELECT shipment_id, count(*) AS scans, min(last_updated) FILTER (current_status = 'delivered') AS delivered_at,
        sum(distance_traveled) AS distance, sum(delivery_penalty) AS penalty
    FROM (SELECT DISTINCT * FROM delivery_status) GROUP BY ALL)
SELECT bookings.*, customer_region, order_day, ifnull(fleet, 0) AS vehicles, ifnull(scans, 0) AS status_events,
    delivered_at, ifnull(distance, 0) AS total_distance, ifnull(penalty, 0) AS total_penalty,
    round((revenue_generated - shipment_cost - total_penalty)::DECIMAL(28, 8), 2)::DOUBLE AS profit
FROM bookings
LEFT JOIN regions USING (customer_id) LEFT JOIN orders USING (shipment_id) LEFT JOIN journeys USING (shipment_id)
"""

PROFIT_CUBE = """
SELECT grouping(shipment_type, priority_level, transport_mode)::INTEGER AS rollup_level,
    shipment_type, priority_level, transport_mode, count(*) AS n_shipments,
    count(DISTINCT customer_id) AS n_customers, sum(revenue_generated) AS total_revenue,
    sum(shipment_cost) AS total_cost, sum(revenue_generated - shipment_cost) AS profit,
    count(*) FILTER (shipment_cost > revenue_generated) AS loss_making
FROM shipments GROUP BY CUBE (shipment_type, priority_level, transport_mode) HAVING count(*) > 0
"""

MONTHLY_REVENUE_GROWTH = f"""
WITH priced AS (
    SELECT shipment_id, date_trunc('month', order_day)::DATE AS order_month, max(revenue_generated) AS price
    FROM shipments JOIN ({_ORDER_DAYS}) USING (shipment_id) GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM priced),
months AS (
    SELECT order_month, count(shipment_id) AS n_shipments, ifnull(sum(price), 0) AS revenue
    FROM calendar LEFT JOIN priced USING (order_month) GROUP BY order_month)
SELECT *, sum(revenue) OVER (PARTITION BY year(order_month) ORDER BY order_month) AS year_to_date_revenue,
    revenue / nullif(lag(revenue, 1) OVER (ORDER BY order_month), 0) AS month_ratio,
    revenue / nullif(lag(revenue, 12) OVER (ORDER BY order_month), 0) AS year_ratio
FROM months
"""

REVENUE_CONCENTRATION = """
WITH earners AS (
    SELECT customer_id, sum(revenue_generated::VARCHAR::DECIMAL(18, 2)) AS amount FROM shipments
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING amount > 0)
SELECT customer_id, amount::DOUBLE AS revenue, row_number() OVER best_first AS revenue_rank,
    amount::DOUBLE / sum(amount) OVER () AS revenue_share,
    (sum(amount) OVER best_first)::DOUBLE / sum(amount) OVER () AS cumulative_share
FROM earners WINDOW best_first AS (ORDER BY amount DESC, customer_id)
"""

COHORT_RETENTION = """
WITH activity AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS active_month
    FROM shipments JOIN shipment_metadata USING (shipment_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
members AS (SELECT customer_id, min(active_month) AS cohort_month FROM activity GROUP BY customer_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INTEGER AS months_since,
    count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM activity JOIN members USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

RFM_SCORES = f"""
WITH purchases AS (
    SELECT customer_id, shipment_id, order_day, ifnull(max(revenue_generated)::VARCHAR::DECIMAL(18, 2), 0) AS price
    FROM shipments JOIN ({_ORDER_DAYS}) USING (shipment_id) WHERE customer_id IS NOT NULL GROUP BY ALL),
buyers AS (
    SELECT customer_id, ((SELECT max(order_day) FROM purchases) - max(order_day))::INTEGER AS recency_days,
        count(*) AS frequency, sum(price) AS spent
    FROM purchases GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
"""
