"""Report clusters against a brute-force union-find over the same links."""

from __future__ import annotations


from tipwright.functions.emails import canonical_email
from tipwright.operators.components import components
from tipwright.plans import clusters, results


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for n, v in links:
        if n in parent and v is not None:
            by_value.setdefault(v, []).append(n)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    label = {n: find(n) for n in nodes}
    size = {}
    for lab in label.values():
        size[lab] = size.get(lab, 0) + 1
    return {n: (label[n], size[label[n]]) for n in nodes}


def test_long_chain_and_hub(spark):
    # A chain a-b-c-d-e through distinct values, a hub value shared by many
    # nodes, an isolated node, a link to an unknown node and NULL values.
    chain = [(f"c{i}", f"v{i}") for i in range(6)] + [(f"c{i+1}", f"v{i}") for i in range(5)]
    hub = [(f"h{i:02d}", "hub") for i in range(30)] + [("c5", "hub")]
    odd = [("zz", None), ("ghost", "v1")]
    links = chain + hub + odd
    nodes = sorted({n for n, _ in links if n != "ghost"})
    got = components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(links, "node string, value string"),
    ).collect()
    want = union_find(nodes, [(n, v) for n, v in links if n != "ghost"])
    assert {r.node: (r.label, r.size) for r in got} == want


def test_report_clusters_match_union_find(spark, medium):
    enriched = results.enrich_results(spark, medium)
    got = clusters.cluster_reports(enriched)
    assert got.columns == ["report_id", "cluster_id", "cluster_size"]
    nodes = [r[0] for r in enriched.select("report_id").where("report_id IS NOT NULL").distinct().collect()]
    links = [tuple(r) for r in clusters.identity_links(enriched).collect()]
    want = union_find(nodes, links)
    rows = got.collect()
    assert len(rows) == len(nodes)
    assert {r.report_id: (r.cluster_id, r.cluster_size) for r in rows} == want
    assert any(r.cluster_size > 1 for r in rows)


def test_cluster_identifiers_cover_every_cluster(spark, medium):
    enriched = results.enrich_results(spark, medium)
    cl = clusters.cluster_reports(enriched)
    desc = clusters.describe_clusters(enriched, cl)
    assert desc.columns == ["cluster_id", "reports", "numbers", "emails", "imeis", "addresses"]
    sizes = {r.cluster_id: r.cluster_size for r in cl.select("cluster_id", "cluster_size").distinct().collect()}
    rows = desc.collect()
    assert {r.cluster_id: r.reports for r in rows} == sizes
    for r in rows:
        for lst in (r.numbers, r.emails, r.imeis, r.addresses):
            assert lst == sorted(set(lst))
    # Reports sharing a cluster share at least one identifier when linked.
    multi = [r for r in rows if r.reports > 1]
    assert all(r.numbers or r.emails or r.imeis for r in multi)


def test_email_is_trimmed_and_lower_cased(spark):
    df = spark.createDataFrame([("  A@X.org ",), ("\t\u00a0A@X.org\n",), (" \n",), ("",), (None,)], "email string")
    got = [r[0] for r in df.select(canonical_email("email")).collect()]
    assert got == ["a@x.org", "a@x.org", None, None, None]
