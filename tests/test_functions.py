import datetime as dt


from orderlens.functions import floor_days_between, lenient_timestamp, normalize_label, parse_export_timestamp, timestamp_flag


def test_strict_parse_accepts_only_export_layout(spark):
    values = ["2021-03-04 05:06:07", " 2021-03-04 05:06:07", "2021-03-04 05:06:07 ", "2021-02-30 00:00:00",
              "0000-00-00 00:00:00", "NaT", "", "n/a", "10/08/2022 21:26", "2021-04-28T04:24:18", None,
              "2021-03-04 05:06:07\n", "2021-03-04 24:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_export_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2021, 3, 4, 5, 6, 7)
    assert all(v is None for v in got[1:])
    flags = [r[0] for r in df.select(timestamp_flag("t")).collect()]
    assert flags[0] == "ok" and flags[10] == "missing"
    assert set(flags[1:10] + flags[11:]) == {"malformed"}




def test_floored_elapsed_days(spark):
    rows = [("2020-01-01 10:00:00", "2020-01-02 09:00:00", 0),   # 23 hours across midnight
            ("2020-01-05 10:00:00", "2020-01-05 05:00:00", -1),  # minus 5 hours
            ("2020-01-01 00:00:00", "2021-01-01 00:00:00", 366),
            ("2020-01-01 00:00:00", "2020-12-31 23:00:00", 365),  # 365 days 23 hours
            ("2020-01-01 00:00:00", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, want long")
    got = df.select(floor_days_between(parse_export_timestamp("a"), parse_export_timestamp("b")).alias("d"),
                    "want").collect()
    assert [r.d for r in got] == [r.want for r in got]


def test_normalize_label_rules_and_idempotence(spark):
    values = [" Casa Arredo ", "casa-arredo", "casa__arredo", "CASA - arredo", "", "   ", None, "giocattoli"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    once = df.select(normalize_label("c").alias("n"))
    got = [r.n for r in once.collect()]
    assert got == ["casa_arredo"] * 4 + ["unknown"] * 3 + ["giocattoli"]
    twice = [r[0] for r in once.select(normalize_label("n")).collect()]
    assert twice == got


def test_lenient_parser_recovers_other_layouts(spark):
    values = ["2021-04-28T04:24:18", "10/08/2022 21:26", " 2021-03-04 05:06:07 ", "NaT", "n/a", "",
              "0000-00-00 00:00:00", "not-a-date", "2021-04-28T04:24:18.250Z"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(lenient_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2021, 4, 28, 4, 24, 18)
    assert got[1] == dt.datetime(2022, 8, 10, 21, 26)
    assert got[2] == dt.datetime(2021, 3, 4, 5, 6, 7)
    assert got[3:8] == [None] * 5
    assert got[8] == dt.datetime(2021, 4, 28, 4, 24, 18)
    # A wall-clock time inside a daylight-saving gap is kept as written in any zone.
    gap = spark.createDataFrame([("2021-03-14 02:30:00",)], "t string").select(lenient_timestamp("t"))
    for zone in ["America/New_York", "UTC"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert gap.first()[0] == dt.datetime(2021, 3, 14, 2, 30)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_no_python_udf_in_cleaning_plan(spark, data_dir):
    from orderlens import jobs

    plan = jobs.clean_orders_frame(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_delivery_days_do_not_depend_on_session_zone(spark):
    rows = [("2019-11-02 12:00:00", "2019-11-04 11:30:00"), ("2021-03-13 23:00:00", "2021-03-15 00:30:00")]
    df = spark.createDataFrame(rows, "a string, b string")
    expr = floor_days_between(parse_export_timestamp("a"), parse_export_timestamp("b")).alias("d")
    results = []
    for zone in ["UTC", "America/Sao_Paulo", "America/New_York"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append([r.d for r in df.select(expr).collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2] == [1, 1]
