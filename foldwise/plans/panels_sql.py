"""DuckDB reference queries for the panel jobs."""

from __future__ import annotations

from foldwise.plans.shared_sql import finite_or_null

COUNTRY_PANEL_REPORT = f"""
    WITH layers AS (
        SELECT 'series' AS layer, 'year' AS x_var, obs_year::DOUBLE AS x, * FROM country_years
        UNION ALL
        SELECT 'trail', 'life.expectancy', life_expectancy, * FROM country_years WHERE obs_year BETWEEN 1970 AND 1975
        UNION ALL
        SELECT 'snapshot', 'life.expectancy', life_expectancy, * FROM country_years WHERE obs_year = 1975)
    SELECT layer, record_id, country, region_name, obs_year, x_var, {finite_or_null("x")} AS x,
           {finite_or_null("fertility_rate")} AS fertility_rate
    FROM layers"""

MERGE_PANEL_REVISIONS = """
    SELECT country, obs_year, record_id, region_name, life_expectancy, fertility_rate, population, published_at
    FROM country_years WHERE country IS NOT NULL AND obs_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, obs_year ORDER BY published_at DESC, record_id DESC) = 1"""

PANEL_TRAJECTORIES = f"""
    SELECT country, obs_year, region_name, life_expectancy, fertility_rate,
           row_number() OVER (PARTITION BY country ORDER BY obs_year)::INT AS step_no, obs_year = 1975 AS is_snapshot
    FROM ({MERGE_PANEL_REVISIONS})
    WHERE obs_year BETWEEN 1970 AND 1975 AND isfinite(life_expectancy) AND isfinite(fertility_rate)"""
