"""Weather tagging, the archives over several batches, and the table counts of a refresh."""

import glob
import re

from footfall.operators.readings import ENRICHED_COLUMNS, enrich_readings
from footfall.plans.warehouse import Warehouse
from tests import golden
from tests.conftest import rows

# Weather of the golden polls as a reader of the landed rows would look it up.
WEATHER_OF = {w[0]: (w[1], w[2], w[4]) for w in golden.WEATHER}
DESCRIPTION = {"3": "overcast", "0": "clear sky"}


def enriched(record):
    poll_id, pos, *fields, ltr, rtl, _ = record
    weather = WEATHER_OF.get(poll_id, (None, None, None))
    return (poll_id, pos, *fields, ltr or "0", rtl or "0", *weather, DESCRIPTION.get(weather[2], "UNDEFINED WEATHER CODE"))


def test_records_get_the_weather_of_their_poll(spark):
    found = {(r.poll_id, r.pos): tuple(r) for r in enrich_readings(golden.golden_landing(spark)).select(*ENRICHED_COLUMNS).collect()}
    n1, n6 = golden.N1, golden.N6
    assert found[101, 1] == (101, 1, n6, "Torbogen Radar", "7", "1697536810", "2023-10-17 10:00:10", "2.5", "4.4", "2.9", "5.0", "3", "overcast")
    # A code that isn't listed, a poll without weather, and a reading older than its poll.
    assert found[102, 0][7:] == ("0", "0", "2.9", "6.0", "48", "UNDEFINED WEATHER CODE")
    assert found[105, 0] == (105, 0, n1, "Seebrücke Nord", "3", "1697547600", "2023-10-17 13:00:00", "0", "0", None, None, None, "UNDEFINED WEATHER CODE")
    assert found[100, 1][9:] == ("-1.0", "0.0", "0", "clear sky")
    assert found == {r[:2]: enriched(r) for r in golden.RECORDS}


def test_refresh_returns_the_size_of_every_table(spark, scratch):
    landing = golden.golden_landing(spark)
    wh = Warehouse(spark, scratch)
    wh.init(landing.device_register)
    wh.stage(landing)
    assert {r.table_name: r.n_rows for r in wh.refresh().collect()} == {
        "staged_readings": 0, "d_weather": len(golden.EXPECTED_WEATHER), "fact_footfall_stage": len(golden.EXPECTED_HISTORY_ORDER),
        "fact_footfall": len(golden.EXPECTED_FACTS), "reading_history": len(golden.EXPECTED_HISTORY_ORDER),
        "d_date": 731, "d_time": 1440, "d_device": len(golden.DEVICES),
    }


def test_records_are_shuffled_once_for_their_polls_weather(spark):
    plan = enrich_readings(golden.golden_landing(spark))._jdf.queryExecution().executedPlan().toString()
    # Copies go where the join by poll needs them; a shuffle by all columns would come on top.
    assert "hashpartitioning(poll_id" in plan
    assert not re.search(r"hashpartitioning\(poll_id#\d+L, pos#", plan)
