"""Lines whose fields have their declared types are read without a VARIANT, with equal results."""

from parkpulse.operators.flatten import checked_ride_rows, observed_rides, ride_rows
from parkpulse.sources.landed import classify_wait_lines, wait_documents, with_versions
from tests.conftest import landed_lines

PATH = "source=queue_times/year=2025/month=03/day=07/hour=04/minute={:02d}/park_1.json"
RIDE = '{"id":2,"name":"A","is_open":true,"wait_time":5,"last_updated":"2025-03-07T04:00:00Z"}'
PLAIN = [
    '{"park_id":1,"lands":[{"id":3,"name":"L","rides":[%s,%s]}],"rides":[%s]}' % (RIDE, RIDE, RIDE),
    '{"park_id":"1","rides":[{"id":"2","name":"45","is_open":"true","wait_time": "-5","last_updated":"2025"},null]}',
    ' {"rides":null,"lands":[null,{"rides":[{"name":"x: \\"45\\"","last_updated":"{"}]}]}',
    '{"park_id":null,"rides":[]}',
]
# Made-up lines with values of other types, repeated keys, or text that is no JSON object.
ODD = [
    '{"park_id":1.5,"rides":[{"id":12.0,"name":12.50,"wait_time":1e1,"is_open":1}]}',
    '{"park_id":"x","rides":[{"id":{"a":1},"name":["b"],"is_open":"TRUE","wait_time":"n/a","last_updated":{"t":1}}]}',
    '{"park_id":1,"rides":{"id":1},"lands":[7,{"id":"y","name":{"n":1},"rides":[5,"z",%s]}]}' % RIDE,
    '{"park_id":1,"rides":[{"id":-0,"name":-0,"wait_time":12345678901234567890,"last_updated":5}]}',
    '{"park_id":1,"rides":[{"id":1,"id":"q","name":12345678901234567890}],"rides":[%s,{"id":""}]}' % RIDE,
    '{"park_id":1,"rides":[%s]},"x":2' % RIDE, '{"park_id":1} {}', '{"park_id":1}] [', "{'park_id':1}", '{"park_id":NaN}', "[]", "null", "", "{",
    '{"rides":[{"name" :{"a":1},"\\u0069d":{"b":2}}]}',
]


def _rows(df):
    return sorted(map(repr, df.collect()))


def _offences(df):
    return _rows(df.where("offences IS NOT NULL").selectExpr("line_id", "inline(offences)"))


def test_results_do_not_depend_on_how_a_line_is_read(spark):
    lines = landed_lines(spark, [(PATH.format(n), [line], None) for n, line in enumerate(PLAIN + ODD)] + [(PATH.format(77), PLAIN, None)])
    for shape in (ride_rows, observed_rides):
        assert _rows(shape(with_versions(lines))) == _rows(shape(classify_wait_lines(lines)))
    direct, parsed = (checked_ride_rows(x) for x in (with_versions(lines), classify_wait_lines(lines)))
    assert _offences(direct) == _offences(parsed)
    assert _rows(direct.drop("offences")) == _rows(parsed.drop("offences"))


def test_only_unusual_lines_are_parsed_into_variants(spark):
    lines = landed_lines(spark, [(PATH.format(n), [line], None) for n, line in enumerate(PLAIN + ODD)])
    read = wait_documents(with_versions(lines), "array<struct<id:bigint,name:string,is_open:boolean,wait_time:bigint,last_updated:string>>")
    assert [r[0] for r in read.where("plain IS NOT NULL").select("line_id").orderBy("line_id").collect()] == [1, 2, 3, 4]
