"""Weekly weather does not depend on the order rows arrive in."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.operators.weekly import weekly_weather


def test_mean_on_a_bucket_edge_is_exact_under_any_partitioning(spark):
    # Made-up week of temperatures whose mean is exactly 25.0 (the Mild/Warm edge);
    # a floating-point sum of these values depends on the order of addition.
    temps = [24.9, 25.1, 25.3, 24.7, 25.2, 24.8, 25.0]
    rows = [(1, dt.date(2024, 1, 2) + dt.timedelta(days=i), t, 0.1 * (i + 1), 0.3)
            for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, "region_id bigint, obs_date date, temperature_2m_max double, "
                                     "precipitation_sum double, et0_fao_evapotranspiration double")
    results = set()
    for parts in (1, 3, 7):
        r = weekly_weather(df.repartition(parts, F.rand(parts))).collect()
        results.add(tuple((x["temp_max"], x["precip"], x["et0"]) for x in sorted(r, key=lambda x: x["week_end"])))
    assert len(results) == 1
    # 2024-01-02 is a Tuesday: all seven days belong to the week ending Monday 2024-01-08.
    (week,) = next(iter(results))
    assert week[0] == 25.0
    total = weekly_weather(df.withColumn("region_id", F.lit(1))).agg(F.sum("precip")).first()[0]
    assert abs(total - 2.8) < 1e-12
