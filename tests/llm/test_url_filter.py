"""URLs without a rule are judged by what all labelled URLs say of their host."""

from __future__ import annotations

from starweave.llm.url_filter import filter_urls


def test_hosts_outside_the_sample_keep_their_share(spark):
    names = [f"site{i:02}.net" for i in range(40)]
    wanted = {name: "block" if int(name[4:6]) * 7 % 11 < 5 else "allow" for name in names}
    rules = {f"www.{name}/": verdict for name, verdict in wanted.items()}
    urls = [(f"http://www.{name}/page/{i}",) for name in names for i in range(60)] + [(f"http://new.{name}/page/1",) for name in names]
    found = filter_urls(spark.createDataFrame(urls, "url string"), rules, sample_rows=60)
    judged = {r.host.removeprefix("new."): r.verdict for r in found.where("rule is null").collect()}
    assert judged == wanted
