"""Shared fragments of the SQL that states what the reports return."""


def mean_sql(column: str, places: int) -> str:
    """SQL of the exact rounded mean: micro-unit integer sum, halves up."""
    return (f"floor(CAST(sum(CAST(floor({column} * 1000000 + 0.5) AS HUGEINT)) AS DOUBLE)"
            f" / (count({column}) * {10 ** (6 - places)}) + 0.5) / {10 ** places}")


ENRICHED_SQL = """
SELECT a.datetime, a.location_id, a.pollutant_id, a.value, a.min_val, a.max_val, a.sd,
       l.country_id, c.country_name, l.locality, p.name AS pollutant, p.units, p.display_name,
       c.gdp_per_capita, c.region
FROM aqi_readings a
JOIN monitor_sites l ON a.location_id = l.id
JOIN country_facts c ON l.country_id = c.id
JOIN pollutant_params p ON a.pollutant_id = p.id
"""

STATION_COUNTRY_SQL = """
(SELECT max(c.country_name) FROM monitor_sites l JOIN country_facts c ON l.country_id = c.id
 WHERE l.id = 7001)
"""
