"""Hand-written landed files for the golden cases.  All content is made up."""

CATALOG_PATH = "source=parks_metadata/year=2025/month=03/day=07/hour=04/minute=05/parks_list_eu.json"
CATALOG_LINES = [
    '{"id":1,"name":"Alpha","extra":true,"parks":[{"id":10,"name":"Lac Doré","continent":"Europe","country":"France","latitude":"49.5","longitude":"2.25","timezone":"Europe/Paris"},{"id":11,"name":"Twin","continent":"Asia","country":"Japan","latitude":35.5,"longitude":null,"timezone":""}]}',
    '{"id":2,"name":"Beta","parks":[{"id":12,"name":"Twin","latitude":0,"longitude":0},{"name":"No Id"}]}',
    '{"id":3,"name":"Empty","parks":[]}',
    '{"id":13,"name":"Standalone"}',
    '{"id":4,"parks":[{"id":10,"name":"Lac Doré"}]}',
]

WAIT_FILES = [
    (
        "source=queue_times/year=2025/month=03/day=07/hour=04/minute=05/park_10.json",
        [
            '{"lands":[{"id":100,"name":"North","rides":[{"id":1,"name":"A","is_open":true,"wait_time":15,"last_updated":"2025-03-07T04:03:07.000Z"},{"id":2,"name":"B","is_open":true,"wait_time":16,"last_updated":"2025-03-07T05:03:07+01:00"}]},{"id":101,"name":"Empty","rides":[]},{"id":102,"rides":[{"id":3,"name":"C","is_open":"true","wait_time":"45"}]}],"rides":[{"id":1,"name":"A","is_open":false,"wait_time":0}],"park_id":10}'
        ],
    ),
    ("source=queue_times/year=2025/month=03/day=07/hour=04/minute=05/park_11.json", ['{"park_id":11}']),
    (
        "source=queue_times/year=2025/month=03/day=07/hour=04/minute=06/park_12.json",
        [
            '{"lands":null,"rides":[{"id":4,"name":"D","is_open":false,"wait_time":46},{"id":5,"name":{"en":"E"},"wait_time":-1},{"id":6,"name":"F","wait_time":null},null],"park_id":12,"extra":1}'
        ],
    ),
    (
        "source=queue_times/year=2025/month=03/day=08/hour=00/minute=00/park_13.json",
        [
            '{"lands":[{"id":103,"name":"General","rides":[{"id":7,"name":"G","wait_time":1},{"id":7,"name":"G","wait_time":1}]}],"rides":{"id":8},"park_id":13}'
        ],
    ),
]
