"""Dashboard labels: PM2.5 health bands, ceilings and the report date."""

from pyspark.sql import Column, functions as F

# PM2.5 health bands in µg/m³, lower edge included; the top band includes 500.
PM25_BANDS = [
    (0.0, 12.0, "Good"),
    (12.0, 35.5, "Moderate"),
    (35.5, 55.5, "Unhealthy for Sensitive Groups"),
    (55.5, 150.5, "Unhealthy"),
    (150.5, 250.5, "Very Unhealthy"),
    (250.5, 500.0, "Hazardous"),
]

# Upper cut-offs of daily averages by pollutant name.
POLLUTANT_CEILINGS = {"pm25": 500, "pm10": 500, "o3": 400, "co": 20000, "no2": 250, "so2": 300}

# How the dashboard prints a snapshot date: 'Sunday, December 01, 2024'.
REPORT_DATE_PATTERN = "EEEE, MMMM dd, yyyy"


def pm25_severity(value: Column) -> Column:
    """The band of a PM2.5 value; NULL for NULL and for values outside 0 to 500."""
    expr = None
    last = len(PM25_BANDS) - 1
    for i, (low, high, label) in enumerate(PM25_BANDS):
        upper = (value <= high) if i == last else (value < high)
        cond = (value >= low) & upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def cap_value(name: Column, value: Column, ceilings: dict | None = None) -> Column:
    """Caps ``value`` at its pollutant's ceiling; unlisted names and NULLs pass."""
    ceilings = POLLUTANT_CEILINGS if ceilings is None else ceilings
    table = F.create_map(*[x for k, v in ceilings.items() for x in (F.lit(k), F.lit(float(v)))])
    cap = F.try_element_at(table, name)
    return F.when(cap.isNotNull() & (value > cap), cap).otherwise(value)


def report_date(ts: Column) -> Column:
    """The date part of ``ts`` written as the dashboard shows it."""
    return F.date_format(ts, REPORT_DATE_PATTERN)
