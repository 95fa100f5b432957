"""Every query that has reference SQL returns the same bag of rows as the SQL.

The SQL (DuckDB dialect) lives beside each query in the library and states
what the query returns; here both run over the same sample tables.
"""

import pytest

from helpers import assert_same_as_sql
from tripaudit.plans import fraud, trends, weather, zone


@pytest.mark.parametrize("query, sql", [
    (fraud.fraud_classify, fraud.FRAUD_CLASSIFY_SQL),
    (zone.leakage_stats, zone.LEAKAGE_STATS_SQL),
    (trends.compare_years, trends.COMPARE_YEARS_SQL),
    (weather.rain_elasticity, weather.RAIN_ELASTICITY_SQL),
])
def test_query_matches_reference_sql_on_odd_rows(spark, data_dir, query, sql):
    odd = f"{data_dir}/odd"
    assert_same_as_sql(query(spark, odd), odd, sql)
