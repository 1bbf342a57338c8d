import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.operators.dimensions import DuplicateNodeIdError, build_device_dimension
from footfall.plans import reports
from footfall.plans.star import DerivedStar
from footfall.plans.warehouse import STEPS, StopAfter, Warehouse
from footfall.sources.landing import Landing
from tests import golden
from tests.conftest import rows


def _facts(df):
    return rows(df.select("device_dim_id", "date_dim_id", "time_dim_id", "weather_dim_id", "counter", "ltr", "rtl"))


@pytest.fixture(scope="module")
def derived(spark):
    return DerivedStar(spark, golden.golden_landing(spark))


def test_derived_star_follows_the_rules(derived):
    assert _facts(derived.facts) == sorted(golden.EXPECTED_FACTS, key=repr)
    assert rows(derived.d_weather) == sorted(golden.EXPECTED_WEATHER, key=repr)
    assert rows(derived.staging_rejects.select("poll_id", "pos", "reject_reason")) == sorted(
        golden.EXPECTED_STAGING_REJECTS, key=repr)
    assert rows(derived.fact_rejects.select("poll_id", "pos", "reject_reason")) == sorted(
        golden.EXPECTED_FACT_REJECTS, key=repr)
    history = derived.history.orderBy("id").collect()
    assert [r.id for r in history] == list(range(1, len(golden.EXPECTED_HISTORY_ORDER) + 1))
    assert [(r.poll_id, r.pos) for r in history] == golden.EXPECTED_HISTORY_ORDER


def test_staged_values_are_typed_as_sent(derived):
    staged = {(r.poll_id, r.pos): r for r in derived.staged.collect()}
    assert staged[(101, 6)].counter == 8                      # 7.5 rounds half away from zero
    assert staged[(103, 1)].counter == 30                     # ' 30' is a number
    assert staged[(101, 4)].name == "Marktgasse "             # names kept exactly
    assert float(staged[(101, 1)].ltr) == 2.5 and float(staged[(101, 0)].ltr) == 0.0
    assert staged[(104, 2)].counter is None                   # absent counter stays NULL
    assert float(staged[(103, 0)].temperature) == 3.0 and staged[(103, 0)].weather_desc == "overcast"


def test_reports_on_golden(derived):
    got = {r.device_name: r.visitors for r in reports.visitors_per_device(derived, 20231017).collect()}
    assert got == golden.EXPECTED_VISITORS
    cold = {r.device_name: r.visitors for r in reports.visitors_below_temperature(derived, 20231017, 3).collect()}
    assert cold == {"Seebrücke Nord": 10, "Marktgasse": 6, "Uferweg": 8, "Kornplatz": 1,
                    "Torbogen Wifi": 8, "Torbogen Radar": 11}
    assert reports.visitors_on_weekday(derived, 20231017, "Monday").count() == 0
    assert reports.visitors_on_weekday(derived, 20231017, "tuesday").count() == 0
    assert {r.device_name: r.visitors for r in reports.visitors_on_weekday(derived, 20231017).collect()} == \
        golden.EXPECTED_VISITORS
    in_range = {r.device_name: r.visitors for r in reports.visitors_in_time_range(derived, 1000, 1200).collect()}
    assert in_range == {"Seebrücke Nord": 30, "Torbogen Radar": 7, "Uferweg": 8}
    timeline = rows(reports.device_temperature_timeline(derived, 20231017))
    assert timeline == [(1000, 2.9), (1200, 3.0), (1205, 3.0)]
    assert rows(reports.temperature_frequency(derived)) == [(-1.0, 1), (2.9, 2), (3.0, 1)]
    assert reports.count_facts_on_date(derived, 20231016).head().n_rows == 0
    assert rows(reports.silent_devices(derived)) == [(8, "AA00000000000008", "Stiller Winkel")]


def test_duplicate_node_ids_are_refused(spark):
    register = spark.createDataFrame(golden.DEVICES + [(9, golden.N1, "Copy", "wifi", 0, 1.0, 1.0)],
                                     golden.golden_landing(spark).device_register.schema)
    with pytest.raises(DuplicateNodeIdError):
        build_device_dimension(register)


def _assert_warehouse_matches(wh):
    assert _facts(wh.facts()) == sorted(golden.EXPECTED_FACTS, key=repr)
    assert rows(wh.read("d_weather")) == sorted(golden.EXPECTED_WEATHER, key=repr)
    assert rows(wh.rejects("staging_rejects")) == sorted(golden.EXPECTED_STAGING_REJECTS, key=repr)
    assert rows(wh.rejects("fact_rejects")) == sorted(golden.EXPECTED_FACT_REJECTS, key=repr)
    history = wh.history().orderBy("id").collect()
    assert [(r.poll_id, r.pos) for r in history] == golden.EXPECTED_HISTORY_ORDER
    assert [r.id for r in history] == list(range(1, len(history) + 1))
    assert wh.count("staged_readings") == 0


def test_warehouse_load_and_replay(spark, scratch):
    landing = golden.golden_landing(spark)
    wh = Warehouse(spark, f"{scratch}/wh")
    counts = {r.table_name: r.n_rows for r in wh.init(landing.device_register).collect()}
    assert counts == {"d_date": 731, "d_time": 1440, "d_device": 8, "d_weather": 0, "fact_footfall": 0,
                      "staged_readings": 0, "reading_history": 0}
    wh.load(landing)
    _assert_warehouse_matches(wh)
    wh.load(landing)  # a replay changes nothing
    _assert_warehouse_matches(wh)


def test_one_poll_per_batch_in_arrival_order(spark, scratch):
    landing = golden.golden_landing(spark)
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.init(landing.device_register)
    order = [r.poll_id for r in landing.polls().orderBy("landed_at", "poll_id").collect()]
    for poll_id in order:
        wh.load(landing.restrict(landing.poll_log.filter(F.col("poll_id") == poll_id)))
    _assert_warehouse_matches(wh)


@pytest.mark.parametrize("step", STEPS)
def test_resume_after_any_step(spark, scratch, step):
    landing = golden.golden_landing(spark)
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.init(landing.device_register)
    with pytest.raises(StopAfter):
        wh.load(landing, stop_after=step)
    wh.load(landing)
    _assert_warehouse_matches(wh)


def test_jobs_on_a_landing_folder(spark, scratch):
    golden.write_golden_landing(spark, f"{scratch}/landing")
    facts = jobs.batch_load_polls(spark, f"{scratch}/landing", f"{scratch}/wh")
    assert _facts(facts) == sorted(golden.EXPECTED_FACTS, key=repr)
    rebuilt = jobs.rebuild_facts_from_history(spark, f"{scratch}/landing", f"{scratch}/wh2")
    assert _facts(rebuilt) == sorted(golden.EXPECTED_FACTS, key=repr)
    audit = {r.constraint_name: r.violations for r in
             jobs.audit_star_constraints(spark, f"{scratch}/landing", f"{scratch}/wh3").collect()}
    assert len(audit) == 14 and set(audit.values()) == {0}


def test_init_replaces_an_earlier_warehouse(spark, scratch):
    landing = golden.golden_landing(spark)
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.init(landing.device_register)
    wh.load(landing)
    wh.init(landing.device_register)
    assert wh.facts().count() == 0 and wh.history().count() == 0
    wh.load(landing)
    _assert_warehouse_matches(wh)


def test_rejects_left_in_staging_by_a_stopped_load_are_kept(spark, scratch):
    landing = golden.golden_landing(spark)
    wh = Warehouse(spark, scratch)
    wh.init(landing.device_register)
    wh.stage(landing)
    # As if the load had stopped before it copied the rejects to their table.
    wh.clear("staging_rejects")
    wh.stage(landing.restrict(landing.polls().limit(0)))
    assert rows(wh.rejects("staging_rejects")) == sorted(golden.EXPECTED_STAGING_REJECTS, key=repr)
