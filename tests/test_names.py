import random
import unicodedata

from parkpulse.operators.names import suggest_names


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _folded(name):
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def _misspelt(draw, name):
    letters = list(name)
    for _ in range(draw.randrange(4)):
        at = draw.randrange(len(letters) + 1)
        letters[at : at + draw.randrange(2)] = draw.choice(["", "a", "é", "ß", "𝄞", " "])
    return "".join(letters)


def test_suggestions_equal_comparing_all_names(spark):
    draw = random.Random(5)
    long = "The Grand and Glorious Adventure Park of "
    known = ["", "a", "Éden", "eden", "Eden  ", "Wald", "Wild"] + [
        draw.choice(["", long]) + "".join(draw.choices("abÉ", k=draw.randrange(1, 7))) for _ in range(60)]
    index = {name: n for n, name in enumerate(dict.fromkeys(known))}
    asked = [(n, _misspelt(draw, draw.choice(known))) for n in range(300)]
    asked += [(300, "ÉDEN "), (301, "\tedén"), (302, None), (303, "nothing like any of them"), (304, "wold")]
    asked += asked[:20] + [(400, asked[0][1])]
    expected = {}
    for name in {name for _, name in asked if name is not None and name not in index}:
        distance, best = min((_distance(_folded(name), _folded(k)), k) for k in index)
        if distance <= 2:
            expected[name] = (best, index[best], distance, len({n for n, other in asked if other == name}))
    found = suggest_names(spark.createDataFrame(asked, "watch_id long, park_name string"),
                          spark.createDataFrame(list(index.items()), "park_name string, park_id long")).collect()
    assert {r["park_name"]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected) > 100
    assert expected["ÉDEN "] == ("Éden", 2, 0, 1) and expected["wold"][0] == "Wald"
