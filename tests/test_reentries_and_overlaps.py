"""Re-entered cases, double-booked time, open receivables and haulage checks on small made-up rows."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cairn.operators.linking import linked_groups, similar_sets, word_triples
from cairn.plans import  payroll
from tests.landing import land

DAY = datetime(2025, 6, 2)


def _case(case_id, description, published="2025-06-02T08:00:00Z", project="1", occurred="01/06/2025", extracted=DAY):
    row = dict(case_id=case_id, occurred=occurred, published=published, description=description, status="Done", extracted_at=extracted)
    return row | {"project": None if project is None else {"id": project, "name": "x"}}


def _rows(rows, schema):
    return [tuple(row.get(name) for name in schema) for row in rows]


def _land(spark, **tables):
    from cairn.sources.tables import RAW_SCHEMAS

    names = lambda table: spark.createDataFrame([], RAW_SCHEMAS[table]).columns
    return land(spark, {table: _rows(rows, names(table)) for table, rows in tables.items()})


def test_similar_sets_against_all_pairs(spark):
    pick = random.Random(3)
    base = [pick.sample(range(60), pick.randint(1, 25)) for _ in range(12)]
    rows = []
    for k in range(150):
        own = set(pick.choice(base))
        for _ in range(pick.randint(0, 4)):
            own ^= {pick.randrange(60)}
        rows.append((k, k % 2, sorted(own or {1})))
    sets = spark.createDataFrame(rows, "id long, part int, elements array<long>")
    for percent in (50, 80, 100):
        alike = {
            (a, b)
            for a, p, x in rows
            for b, q, y in rows
            if a < b and p == q and 100 * len({*x} & {*y}) >= percent * len({*x} | {*y})
        }
        assert alike and {tuple(row) for row in similar_sets(sets, "part", percent).collect()} == alike


def test_groups_of_a_long_chain_and_a_star(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:]), *((100, k) for k in range(101, 130)), (100, 101), (200, 200)]
    found = {row.id: row.group_id for row in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(40), 0), **dict.fromkeys(range(100, 130), 100), 200: 200}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_runs_of_short_texts(spark):
    texts = spark.createDataFrame([("a b",), ("A  B c",), ("a b c d a b c",), ("",), (None,)], "text string")
    assert [None if row[0] is None else len(row[0]) for row in texts.select(word_triples(texts.text)).collect()] == [1, 1, 4, None, None]


def _record(record_id, start, stop, employee="7", **more):
    at = lambda hour: hour if hour is None or isinstance(hour, str) else (DAY + timedelta(hours=hour)).isoformat() + "Z"
    row = dict(record_id=record_id, employee_number=employee, company_id=1, trans_date="2025-06-02", start_time=at(start), stop_time=at(stop))
    return row | dict(modified_at="2025-06-03T00:00:00Z", extracted_at=DAY) | more


def test_double_booked_time(spark):
    records = [
        _record("a", 8, 12),
        _record("b", 10, 14),
        _record("c", 12, 16),
        _record("d", 8, 12, " 8 "),
        _record("e", 12, 16, "8"),
        _record("f", 20, 53, "9"),  # over three days
        _record("g", 23, 50, "9"),
        _record("h", 51, 52, "9"),
        _record("i", "2025-06-02T10:00:00+02:00", 9, "10"),
        _record("j", "2025-06-02T08:30:00", 10, "10"),
        _record("k", 8, 12, "11"),
        _record("l", 8, 12, "11", is_deleted=True),
        _record("m", 12, 8, "11"),
        _record("n", "soon", 12, "11"),
        _record("o", 8, None, "11"),
        _record("p", 8, 12, " "),
        _record("q", 8, 12, " "),
        _record("k", 9, 13, "11", extracted_at=DAY + timedelta(1)),
    ]
    found = {(row[0], (row[1] - DAY).total_seconds() / 3600, (row[2] - DAY).total_seconds() / 3600, *row[3:]) for row in payroll.double_booked_time(spark, _land(spark, payroll_lines=records + records[:4])).collect()}
    assert found == {("7", 10, 14, 240.0, 3, "a,b,c"), ("9", 23, 50, 1620.0, 2, "f,g"), ("9", 51, 52, 60.0, 2, "f,h"), ("10", 8.5, 9, 30.0, 2, "i,j")}


def _invoice(number, amount, extract, customer="K1", feed="unpaid", invoiced=date(2025, 6, 2), paid_after=None, currency="NOK"):
    row = dict(feed=feed, extract_date=extract, transaction_number=number, sequence_number="1", customer_id=customer, invoice_date=invoiced, currency=currency)
    if paid_after is not None:
        row |= dict(pay_date=datetime.combine(invoiced, datetime.min.time()) + timedelta(paid_after), payment_period=202506)
    return row | dict(amount=Decimal(amount), remaining_amount=Decimal(amount))


def test_elements_are_never_sent_whole_to_every_executor(spark):
    sets = spark.createDataFrame([(1, "e", [1, 2, 3]), (2, "e", [1, 2, 3])], "id long, event string, elements array<long>")
    found = similar_sets(sets, "event")
    assert [tuple(row) for row in found.collect()] == [(1, 2)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
