"""Pseudonyms: one person per email, in every table and run, and nothing personal in the written tables."""

import hashlib
import hmac

from seatline.operators.privacy import with_person
from seatline.plans.bookings import pseudonymize_bookings_to
from seatline.session import new_run_dir
from seatline.sources.tables import read_table, table_path


def test_person_follows_the_email_alone(spark):
    # made-up passengers
    emails = ["Ann@x.io", " ann@X.io\t\r\n", "ann@x.i o", "ÄNN@x.io", "änn@x.io", "", " \n", None]
    rows = spark.createDataFrame([(i, f"name {i}", e) for i, e in enumerate(emails)], "id INT, passenger_name STRING, passenger_email STRING")
    out = with_person(rows, "key")
    assert out.columns == ["id", "person"]
    person = [r.person for r in out.orderBy("id").collect()]
    assert person[0] == person[1] == hmac.new(b"key", b"ann@x.io", hashlib.sha256).hexdigest()
    assert len(set(person[1:5])) == 4 and person[5:] == [None] * 3
    assert not {r.person for r in with_person(rows, "other").collect()} & set(person[:5])


def test_tables_hold_no_personal_data(spark, odd):
    out = new_run_dir(spark, "pseudonyms")
    rows = pseudonymize_bookings_to(spark, odd, out, "key").collect()
    assert len({(r.source, r.row_id) for r in rows}) == len(rows)
    for name, without in {"bookings": set(), "booking_commands": set(), "booking_posts": {"body"}}.items():
        before, after = read_table(spark, odd, name), spark.read.parquet(table_path(out, name))
        kept = set(before.columns) - without - {"passenger_name", "passenger_email"}
        assert kept <= set(after.columns) and not {"body", "passenger_name", "passenger_email"} & set(after.columns)
        row_id = before.columns[0]
        assert after.count() == before.select(row_id).distinct().count() == sum(r.source == name for r in rows)
    emails = {r.id: r.passenger_email for r in read_table(spark, odd, "bookings").collect()}
    people = {r.row_id: r.person for r in rows if r.source == "bookings"}
    same = {}
    for i, email in emails.items():
        same.setdefault(email.encode().strip(b" \t\r\n").lower(), set()).add(people[i])
    assert all(len(p) == 1 for p in same.values()) and len(set().union(*same.values())) == len(same)
