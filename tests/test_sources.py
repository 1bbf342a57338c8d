"""JSON poll payloads, CSV archives and the JDBC copy: exact round trips on rows the tests build."""

import json
import os
import uuid
from footfall.sources.payloads import scan_sensor_payloads, scan_weather_payloads
from tests.conftest import rows


def _write_lines(folder, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "polls.json"), "w", encoding="utf-8") as f:
        for line in lines:
            f.write(json.dumps(line, ensure_ascii=False) + "\n")


def test_payload_scans(spark, scratch):
    # Made-up poll lines: numbers sent as JSON numbers and as text, a missing
    # field, an empty data array, a poll without weather, and one landed twice.
    lines = [
        {"poll_id": 1, "polled_at": "2023-10-17T10:01:00",
         "sensors": {"data": [
             {"nodeid": "AA01", "name": "Seebrücke", "counter": 10, "time": "1697536805",
              "iso_time": "2023-10-17 10:00:05"},
             {"nodeid": "AA02", "name": " Quai, \"Nord\"", "counter": "7.5", "time": 1697536810,
              "iso_time": "2023-10-17 10:00:10", "ltr": 2.5, "rtl": "4.4", "extra": "{\"fw\": 1}"}]},
         "weather": {"current_weather": {"temperature": 2.9, "windspeed": "5.0", "weathercode": 3,
                                         "obs_time": "2023-10-17T10:00"}}},
        {"poll_id": 2, "polled_at": "2023-10-17T10:13:00", "sensors": {"data": []},
         "weather": {"current_weather": {"temperature": "-0.4", "windspeed": "6", "weathercode": "48",
                                         "obs_time": "2023-10-17T10:00"}}},
        {"poll_id": 3, "polled_at": "2023-10-17T10:25:00",
         "sensors": {"data": [{"nodeid": "AA01", "name": "Seebrücke", "time": "1", "iso_time": "n/a"}]}},
    ]
    lines.append(lines[2])
    _write_lines(f"{scratch}/landing", lines)
    sensors = scan_sensor_payloads(spark, f"{scratch}/landing")
    assert sensors.columns == ["poll_id", "pos", "nodeid", "name", "counter", "time", "iso_time", "ltr", "rtl", "extra"]
    assert rows(sensors) == sorted([
        (1, 0, "AA01", "Seebrücke", "10", "1697536805", "2023-10-17 10:00:05", None, None, None),
        (1, 1, "AA02", ' Quai, "Nord"', "7.5", "1697536810", "2023-10-17 10:00:10", "2.5", "4.4", '{"fw": 1}'),
        (3, 0, "AA01", "Seebrücke", None, "1", "n/a", None, None, None),
        (3, 0, "AA01", "Seebrücke", None, "1", "n/a", None, None, None),
    ], key=repr)
    weather = scan_weather_payloads(spark, f"{scratch}/landing")
    assert rows(weather) == sorted([
        (1, "2.9", "5.0", None, "3", None, "2023-10-17T10:00"),
        (2, "-0.4", "6", None, "48", None, "2023-10-17T10:00"),
    ], key=repr)


def test_undeclared_payload_fields_are_kept(spark, scratch):
    # Made-up records with fields that no column is declared for.
    data = [{"nodeid": "AA01", "battery": 81, "fw": {"v": [1, 2]}}, {"nodeid": "AA02", "extra": "as sent", "battery": 5}, {"nodeid": "AA03"}]
    _write_lines(f"{scratch}/landing", [{"poll_id": 1, "sensors": {"data": data}}])
    extra = [r.extra for r in scan_sensor_payloads(spark, f"{scratch}/landing").orderBy("pos").collect()]
    assert json.loads(extra[0]) == {"battery": "81", "fw": '{"v": [1, 2]}'} and extra[1:] == ["as sent", None]
