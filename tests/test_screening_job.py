"""The screening job keeps every application, ranks without gaps and agrees with the summary per job."""

from collections import defaultdict

from peopleledger.plans import screening


def test_ranks_follow_scores_within_each_job(spark, odd_root):
    rows = screening.candidate_screening(spark, odd_root).collect()
    assert [(r["requisition_id"], r["rank"]) for r in rows] == sorted((r["requisition_id"], r["rank"]) for r in rows)
    jobs = defaultdict(list)
    for r in rows:
        jobs[r["requisition_id"]].append(r)
    for pool in jobs.values():
        best = sorted(pool, key=lambda r: (-r["match_score"], r["candidate_id"]))
        assert [(r["candidate_id"], r["rank"]) for r in best] == [(r["candidate_id"], i) for i, r in enumerate(pool, 1)] == [(r["candidate_id"], r["rank"]) for r in pool]
    for r in screening.screening_summary(spark, odd_root).collect():
        pool = jobs.get(r["requisition_id"], [])
        chosen = sum(x["recommendation"] == "Phone Screen" for x in pool)
        assert (r["candidates"], r["recommended"]) == (len(pool), chosen)
        assert abs(r["rejection_rate"] - (1 - chosen / len(pool) if pool else 0)) < 1e-9
