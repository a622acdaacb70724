"""Building blocks on small rows built here, odd rows included."""

import random
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators.joins import data_bytes, keyed_join
from shortfall.operators.ordering import number_rows
from shortfall.operators.rollups import refresh_assembly_metrics
from shortfall.operators.visits import daily_usage, debounce, visit_log
from shortfall.sources.tables import PAGE_REQUESTS


def test_number_rows_matches_a_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), F.col("id")).repartition(13)
    numbered = number_rows(df, [F.desc("v"), F.asc("id")]).collect()
    by_rank = sorted(numbered, key=lambda r: r.row_number)
    assert [r.row_number for r in by_rank] == list(range(1, 5001))
    assert [r.v for r in by_rank] == sorted((r.v for r in numbered), reverse=True)


def test_number_rows_of_nothing(spark):
    empty = spark.range(0).select(F.col("id").alias("v"))
    assert number_rows(empty, [F.asc("v")]).count() == 0


def test_data_bytes_follow_the_texts(spark):
    rows = spark.createDataFrame([(1, "a" * 1000, [1, 2]), (2, None, None)], "k long, title string, parts array<int>")
    assert 1000 < data_bytes(rows) < 1200
    assert data_bytes(rows.filter("k > 2")) == 0


def test_keyed_join_broadcast_and_fallback_agree(spark):
    big = spark.range(0, 2000).withColumnRenamed("id", "k").withColumn("x", F.col("k") * 2)
    keys = spark.createDataFrame([(3,), (5,), (5,), (4000,)], "k long").distinct()
    small = sorted(r.k for r in keyed_join(big, keys, "k").collect())
    shuffled = sorted(r.k for r in keyed_join(big, keys, "k", limit=0).collect())
    assert small == shuffled == [3, 5]
    anti = keyed_join(big, keys, "k", "left_anti", limit=0).count()
    assert anti == 1998


def test_debounce_measures_from_the_last_kept_hit(spark):
    # Request times made up for the test.
    base = datetime(2025, 12, 1, 10, 0, 0)
    seconds = [0, 20, 29, 40, 69, 70]
    rows = [(i, "s1", "https://h/a", base + timedelta(seconds=s)) for i, s in enumerate(seconds)]
    rows += [rows[0], rows[3]]  # identical repeats count once
    # A second key with an idle gap: each side of the gap is walked separately.
    rows += [(100 + i, "s2", "https://h/a", base + timedelta(seconds=s)) for i, s in enumerate([0, 10, 3600, 3610, 3640])]
    df = spark.createDataFrame(rows, "request_id long, session_key string, url string, timestamp timestamp")
    kept = debounce(df, piece_seconds=60).collect()
    by_key = {}
    for r in kept:
        by_key.setdefault(r.session_key, []).append(int((r.timestamp - base).total_seconds()))
    assert sorted(by_key["s1"]) == [0, 40, 70]
    assert sorted(by_key["s2"]) == [0, 3600, 3640]


def test_steady_keys_are_debounced_piece_by_piece(spark):
    """Made-up sessions without pauses, with bursts and with long gaps give what one walk over all hits gives."""
    base, rng = datetime(2025, 12, 1, 10, 0, 0), random.Random(5)
    steps = {"polls": lambda: 10, "bursts": lambda: rng.choice([0, 0, 1, 29, 30, 31]), "mixed": lambda: rng.choice([3, 14, 25, 200]), None: lambda: 17}
    rows, expected = [], set()
    for session, step in steps.items():
        at, last = 0, -100
        for i in range(900):
            at += step()
            rows.append((len(rows), session, "https://h/a", base + timedelta(seconds=at)))
            if at - last >= 30:
                last = at
                expected.add(len(rows) - 1)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "request_id long, session_key string, url string, timestamp timestamp")
    for piece in (40, 300, 3600):
        assert {r.request_id for r in debounce(df, piece_seconds=piece).collect()} == expected


def test_page_usage_shuffles_only_what_it_counts(spark, capsys):
    """Limits of the visit table hold, also for texts that aren't shuffled; an over-long request still restarts the timer."""
    base = datetime(2025, 12, 1, 10, 0, 0)
    rows = [{"request_id": i, "ts": base + timedelta(seconds=at), "session_key": session, "user_id": user, "method": method,
             "path": "/a/", "full_url": "https://h/a/", "remote_addr": "10.0.0.1", "referer": referer}
            for i, (session, at, user, method, referer) in enumerate([  # made up for the test
                ("s", 0, 7, "GET", "r" * 501), ("s", 20, 7, "GET", None), ("s", 31, 7, None, "r" * 500), ("s", 31, 7, None, "r" * 500),
                (None, 5, None, "GET", None), (None, 6, 8, "GET", None), ("t", 9, None, "LONG METHOD", None), ("t", 7200, None, "GET", "")])]
    usage = daily_usage(visit_log(spark.createDataFrame(rows, PAGE_REQUESTS)))
    assert [tuple(r)[2:] for r in usage.collect()] == [(3, 2, 1)]
    usage.explain("formatted")
    shuffled = re.search(r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning.*REPARTITION", capsys.readouterr().out)[1]
    assert {column.split("#")[0] for column in shuffled.split(", ")} == {"request_id", "session_key", "user_id", "url", "timestamp", "_fits"}


def test_url_normalisation_and_client_address(spark):
    # Made-up request values for the test.
    df = spark.createDataFrame([
        ("HTTPS://Host:8443/a;x/b;y=1?q=1#f", "192.0.2.1 , 192.0.2.2", "10.0.0.1"),
        ("https://h/particles/?assembler=&zone=", "", "10.0.0.2"),
        ("http://h/a/", None, "10.0.0.3"),
    ], "full_url string, fwd string, remote string")
    out = df.select(X.normalize_url("full_url").alias("u"), X.client_ip("fwd", "remote").alias("ip")).collect()
    assert [r.u for r in out] == ["https://Host:8443/a;x/b", "https://h/particles/", "http://h/a/"]
    assert [r.ip for r in out] == ["192.0.2.1", "10.0.0.2", "10.0.0.3"]


def test_untracked_requests(spark):
    df = spark.createDataFrame([
        ("/ADMIN/x", None), ("/undefinedfoo", None), ("/a.PNG", None), ("/page", "XMLHttpRequest"),
        ("/admin", None), ("/a.json", None), ("/page", "xmlhttprequest"),
    ], "path string, xrw string")
    tracked = [r.path for r in df.filter(X.is_tracked("path", "xrw")).collect()]
    assert tracked == ["/admin", "/a.json", "/page"]


def test_labels_and_short_names(spark):
    # Staff names made up for the test.
    df = spark.createDataFrame([
        ("u1", "", "Orlova", None, None, " Anna  Petrova "),
        ("u2", "Anna", "Petrova", "Novosibirsk", "Russia", "   "),
        ("u3", "Anna", "", None, "Russia", None),
    ], "username string, first string, last string, city string, country string, picker string")
    out = df.select(X.display_name("first", "last", "username").alias("n"),
                    X.location_label("city", "country").alias("loc"),
                    X.assembler_short("picker").alias("short")).collect()
    assert [r.n for r in out] == ["u1", "Petrova Anna", "Anna"]
    assert [r.loc for r in out] == ["Не указано", "Novosibirsk, Russia", "Russia"]
    assert [r.short for r in out] == ["Petrova", "   ", ""]


def test_search_terms_keep_quoted_phrases():
    assert X.search_terms('70000001 "анна сев"') == ["70000001", "анна сев"]
    assert X.search_terms('  a  "b c"d ') == ["a", "b c", "d"]
    assert X.search_terms("") == []


def test_facets_and_flags(spark):
    from shortfall.operators.staff import filter_facets

    # Staff rows made up for the test.
    df = spark.createDataFrame([
        (1, "Работа", True, datetime(2025, 12, 31, 18, 0), None),
        (2, "Работа", True, datetime(2025, 12, 31, 16, 0), 3),
        (3, "Отпуск", False, datetime(2025, 12, 20, 0, 0), 3),
    ], "id long, status_work string, is_active boolean, date_joined timestamp, role_id long")
    as_of = datetime(2025, 12, 31, 20, 0, tzinfo=timezone.utc)
    today = filter_facets(df, {"is_active": True}, "date_joined", "today", as_of)
    assert sorted(r.id for r in today.collect()) == [1]
    no_role = filter_facets(df, {"role_id": None})
    assert [r.id for r in no_role.collect()] == [1]
    flags = spark.createDataFrame([(101, 49.9), (100, 80.0)], "total_missing long, percent_collected double").select(
        X.assembler_flag().alias("f"), X.collected_class().alias("c")).collect()
    assert [(r.f, r.c) for r in flags] == [(True, "danger"), (False, "success")]


def test_lines_are_summed_up_before_they_meet_their_tasks(spark):
    """Only the sums of each task are sorted for the join, however many lines there are."""
    tasks = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    lines = spark.createDataFrame(
        [(1, 5, 2, False), (1, 4, 4, False), (1, 9, 0, True), (2, 3, 0, False), (3, 7, 0, False), (None, 8, 0, False)],
        "assembly_id long, quantity int, collected_quantity int, black_list boolean")
    got = refresh_assembly_metrics(tasks, lines)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 2, 3), (2, 1, 3), (2, 1, 3), (None, 0, 0)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and plan.index("Join") < plan.index("Aggregate")
