"""Loading arriving rows: what is refused among odd rows, and how often the batch is read."""

from __future__ import annotations

from consentry.operators.loads import load_new_rows
from made_up import counting_reads, registry


def person(key, national_id, email):
    return dict(citizen_id=key, national_id=national_id, email=email)


def test_missing_keys_repeated_ids_and_copies(spark):
    stored = registry(spark, citizens=[person(1, "A", "a@x.org"), person(1, "B", "b@x.org"),
                                       person(None, "C", "c@x.org")])
    arriving = registry(spark, citizens=[
        person(1, "A", "a@x.org"),  # stored already
        person(1, "Z", "z@x.org"), person(1, "Z", "z@x.org"),  # one row, sent twice
        person(5, "C", "c5@x.org"),  # its number is held only by a row without a key
        person(None, "A", "q@x.org"),
        person(7, "", "e7@x.org"), person(8, "", "e8@x.org")])
    got = [tuple(r) for r in load_new_rows(stored, arriving).collect()]
    assert sorted(got, key=str) == [("citizens", 1, "citizen_id", 2, 0), ("citizens", None, "national_id", 1, 0)]


def test_nothing_arrives(spark):
    assert load_new_rows(registry(spark, alerts=[dict(alert_id=1)]), registry(spark)).isEmpty()


def test_the_batch_is_read_once(spark):
    alerts = registry(spark, alerts=[dict(alert_id=i % 4) for i in range(6)]).table("alerts")
    counted, rows_read = counting_reads(alerts)
    load_new_rows(registry(spark, alerts=[dict(alert_id=2)]), registry(spark).with_tables(alerts=counted))
    assert rows_read.value == 6
