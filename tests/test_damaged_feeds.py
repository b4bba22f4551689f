"""Test entry recovery from slightly malformed feeds and count consistency across jobs.

Feeds are synthetic.
"""

from ledeline.jobs.recovery import RecoveredFeeds
from ledeline.operators.entries import parse_entries
from ledeline.operators.feed_monitoring import feed_health
from tests.compare import assert_rows_equal
from tests.tables import create_df, make_rss_feed

ITEM_SUFFIX = (
    "<link>u?a=1&b=2</link><pubDate>Fri, 05 Mar 99 09:30:00 GMT</pubDate></item>"
)
MALFORMED_FEED = f"""<?xml version="1.0" encoding="windows-1252"?><rss><channel>
<item><title>AT&T wins “€5”</title>{ITEM_SUFFIX}
<item><title>caf&eacute; &amp;amp; &made-up;</title><description>&nbsp;</description>{ITEM_SUFFIX}
<item><title><![CDATA[&nbsp; & stay]]></title>{ITEM_SUFFIX}
<item><title>beyond repair</title><description><b></description>{ITEM_SUFFIX}
</channel></rss>"""


def test_recovery_detects_encoding_and_tolerates_invalid_bytes(spark, tmp_path):
    text = "\ufeff" + make_rss_feed("é🙂")
    payloads = [
        text.encode("utf-8"),
        text.encode("utf-16-be"),
        text.encode("utf-16-le")[:-3],
        text.replace("é", "\ud800é\udc00").encode("utf-16-be", "surrogatepass"),
        b"\xff\xfe\x00",
        make_rss_feed().encode(),
        None,
    ]
    recovered = RecoveredFeeds(spark, str(tmp_path))
    recovered.recover(
        create_df(spark, enumerate(payloads), "poll_id bigint, content binary")
    )
    expected_entries = [
        (0, "utf-8", "é🙂"),
        *[(poll_id, "utf-16", "é🙂") for poll_id in (1, 2, 3)],
    ]
    assert_rows_equal(
        recovered.entries().select("poll_id", "encoding", "title"), expected_entries
    )
    expected_problems = [(4, "not_a_feed"), (5, "no_entries"), (6, "not_a_feed")]
    assert_rows_equal(
        recovered.problems().select("poll_id", "problem"), expected_problems
    )
