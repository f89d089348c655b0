"""Templates learned from made-up messages with known templates, and from the stored ones."""

import random

from logsift.operators.templates import template_counts
from logsift.plans import jobs
from tests.helpers import rows


def test_known_templates_are_found(spark):
    rng = random.Random(2)
    users = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(12)]
    hosts = ["north", "south", "east", "west", "centre", "hub", "edge"]
    made = []
    for i in range(2000):
        made += [("INFO", f"user {rng.choice(users)} logged in from {rng.choice(hosts)}", "user <*> logged in from <*>"),
                 ("WARN", f"backup {rng.choice(['started', 'done', 'failed'])}", None),
                 ("ERROR", f"no answer after {i} ms, giving up", "no answer after <*> ms, giving up")]
    made += [("INFO", "", ""), ("INFO", "  \t ", ""), ("DEBUG", "seen once only", "<*>")]
    expected = {}
    for level, message, template in made:
        key = (" ".join(message.split()) if template is None else template, level)
        expected[key] = expected.get(key, 0) + 1
    df = spark.createDataFrame([m[:2] for m in made], "level string, message string")
    got = template_counts(df)
    assert {(r.template, r.level): r.record_count for r in got.collect()} == expected
    assert got.where("template = ''").first().example == ""


def test_every_record_has_one_template(spark, mid_dir):
    templates = {(r.template, r.level): r.record_count for r in jobs.message_template_clustering(spark, mid_dir).collect()}
    assert sum(templates.values()) == sum(n for _, n in rows(jobs.level_message_counts(spark, mid_dir)))
    for template in ("cache miss for key <*>", "field <*> is empty", "GC pause <*> ms", "scheduled job <*> finished"):
        assert any(template.split(" <*>")[0] in found for found, _ in templates)
    assert len(templates) < 1500
