"""Changes between page versions: applied to the old version they give the new one, and no fewer would do."""

import datetime as dt
import random

from sitelens import schemas
from sitelens.operators.versions import changed_places, page_changes


def _kept_at_most(old, new):
    """The length of the longest common subsequence, by the full table."""
    best = [[0] * (len(new) + 1) for _ in range(len(old) + 1)]
    for i, a in enumerate(old):
        for j, b in enumerate(new):
            best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def _applied(old, new, removed, added):
    made = [p for i, p in enumerate(old) if i not in set(removed)]
    for i in added:
        made.insert(i, new[i])
    return made


def test_changes_are_right_and_as_few_as_can_be():
    chance = random.Random(2)
    cases = [([], []), ([], list("ab")), (list("ab"), []), (list("abc"), list("abc")), (list("aaa"), list("aa"))]
    cases += [(chance.choices("abc", k=chance.randint(0, 12)), chance.choices("abcd", k=chance.randint(0, 12))) for _ in range(400)]
    for old, new in cases:
        removed, added = changed_places(old, new)
        assert removed == sorted(removed) and added == sorted(added)
        assert _applied(old, new, removed, added) == new
        assert len(removed) == len(old) - _kept_at_most(old, new) and len(added) == len(new) - _kept_at_most(old, new)


def _page(title, *paragraphs):
    return f"<title>{title}</title>" * (title is not None) + "".join(f"<p>{p}</p>" for p in paragraphs)


def test_versions_of_a_page(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    # A made-up fetch log.
    log = [(1, "u", 200, _page("T", "one", " two ", "three"), None, day(1)), (2, "u", 404, "gone", None, day(2)),
           (3, "u", 200, _page("T", "one", "three", "four"), None, day(3)), (3, "u", 200, _page("T", "one", "three", "four"), None, day(3)),
           (4, "u", 200, _page(None, "no title"), None, day(4)), (5, "u", 200, _page("New", "one", "three", "four", " "), None, day(5)),
           (6, "u", 200, _page("T"), None, day(6)), (7, "v", 200, _page("V", "x"), None, day(1)), (8, "w", None, None, "timeout", day(1))]
    table = spark.createDataFrame([(*r, r[-1]) for r in log], schemas.PAGE_RESPONSES)
    found = {r.fetch_id: r for r in page_changes(table).collect()}
    assert set(found) == {3, 5}
    assert (found[3].previous_id, found[3].title_changed, found[5].previous_id, found[5].title_changed) == (1, False, 3, True)
    assert [tuple(c) for c in found[3].removed] == [(2, "two")] and [tuple(c) for c in found[3].added] == [(3, "four")]
    assert found[5].removed == found[5].added == []
