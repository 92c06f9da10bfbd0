"""Page text and chat turns on small made-up inputs."""

import random

import numpy as np
from pyspark.sql import functions as F

from postpulse.llm import page_text, transcripts


def test_marginals_equal_enumeration():
    model = page_text.default_model()
    nodes = page_text.parse("<body><div class=menu><p>Home</p></div><article><p>" + "Long text here. " * 20 + "</p></article>").nodes
    weights = np.zeros((len(nodes), 2))
    for code in range(2 ** len(nodes)):
        label = [code >> k & 1 for k in range(len(nodes))]
        p = model.root[label[0]] * np.exp(sum(model.features.get(f, 0) for n, x in zip(nodes, label) if x for f in page_text._features(n)))
        for k in range(1, len(nodes)):
            p *= model.change[label[nodes[k].parent]][label[k]]
        for k, x in enumerate(label):
            weights[k, x] += p
    assert np.allclose(model.marginals(nodes), weights[:, 1] / weights.sum(1))


def test_main_text_of_pages(spark):
    story = "The water rose on Tuesday &amp; fell on Friday, said the mayor of the town. " * 3
    page = f"""<html><head><title>x</title><style>p {{}}</style></head><body><nav><ul><li><a href=/>Home</a><li><a>News</a></ul></nav>
        <div class="ad">Buy now.</div><article><h1>High&nbsp;water</h1><p>{story}<p><b>Two<br>lines</b></article>
        <div id=comments><p>First, a long comment by a reader of this page.</p></div><footer>&copy; Town</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<script>x")], "page_id long, url string, html string")
    found = {r.page_id: r for r in page_text.extract_pages(rows.withColumn("text", F.lit(0))).collect()}
    assert found[1].text == "High water\n\n" + story.replace("&amp;", "&").strip() + "\n\nTwo lines"
    assert found[1].n_chars == len(found[1].text)
    assert [found[k].text for k in (2, 3, 4, 5)] == ["", "", "", ""]


STORY = "The water rose on Tuesday and fell on Friday, said the mayor of the town, who had asked for help. " * 3
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"


def test_main_text_of_other_layouts():
    """Made-up layouts that the model hasn't learnt from; each must give the story, and nothing else."""
    plain = [f"<nav>{MENU}</nav><article><h1>High water</h1><section class='{name}'><p>{STORY}</p></section></article>" for name in (
        "president", "shareholders", "social-history", "inside-story", "naval-history", "headersection adverse-weather", "sidewalks")]
    plain += [
        f"<html><head><title>x</title><meta charset=utf-8><article><h1>High water</h1><p>{STORY}</p></article>",
        f"<title>x</title><div class=topmenu>{MENU}</div><div class=maincontent><h1>High water</h1><p>{STORY}</p></div><div class=pageFooter>Town</div>",
        f"<body><div><button>Open<div>menu</div></div><article><h1>High water</h1><p>{STORY}</p></article><select><option>a</body>",
        f"<div id=siteNavBar>{MENU}</div><main><div class=story-text><h1>High water</h1><p>{STORY}</p><div class=share-buttons><a>Send</a></div></div></main>",
        f"<article><h1>High water</h1><p>{STORY}</p></article><div class=comments-area><p>{STORY}</p></div><div class='widget recent'>{MENU}</div>",
    ]
    for page in plain:
        assert page_text.main_text(page) == "High water\n\n" + STORY.strip(), page
    formula = f"<article><p>{STORY}</p><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert page_text.main_text(formula).endswith("So a=2 holds.")
    assert page_text.main_text("<article><p>" + "long " * 300_000 + "</article>") == ("long " * 300_000).strip()


def made_up_chat(rng, turns):
    """A made-up chat; some turns lack a marker but follow a blank line."""
    lines, roles = [], []
    for k in range(turns):
        role = ("user", "assistant")[k % 2]
        name = {"user": "User: ", "assistant": "Assistant: "}[role] if rng.random() < 0.8 else "\n"
        said = [" ".join(rng.choices(["where", "is", "the", "bridge", "market"], k=5 if role == "user" else 25)) for _ in range(1 if role == "user" else 2)]
        lines.append(name + "\n".join(said) + ("?" if role == "user" else "."))
        roles += [role] * len(said)
    return "\n".join(lines), roles


def test_turns_of_held_out_chats_and_parts(spark):
    rng = random.Random(9)
    chats = [made_up_chat(rng, rng.randrange(2, 9)) for _ in range(300)]
    model = transcripts.train(spark.createDataFrame(chats[:200] + [(None, None), ("x", ["user", "user"])], "text string, roles array<string>"))
    right = total = 0
    for text, roles in chats[200:]:
        states = model.decode([o for _, o in transcripts.observed_lines(text)])
        right += sum(transcripts.STATES[s][0] == r for s, r in zip(states, roles))
        total += len(roles)
    assert right / total > 0.97

    # A transcript in parts gives the same lines and roles as in one piece.
    pieces = [text for text, _ in chats[:30]]
    rows = [(1, k, text) for k, text in enumerate(pieces)] + [(2, 0, "\n".join(pieces)), (3, None, None), (None, 0, "User: hi")]
    found = transcripts.recover_turns(spark.createDataFrame(rows, "conv_id long, part int, text string"), model)
    found = found.orderBy("conv_id", "part", "turn").collect()
    lines = {c: [(r.role, line) for r in found if r.conv_id == c for line in r.text.split("\n")] for c in (1, 2, 3, None)}
    assert lines[1] == lines[2] and lines[3] == [] and lines[None] == [("user", "hi")]
    assert all(r.rendered == f"<|{r.role}|>\n{r.text}\n<|end|>" for r in found)


def test_replies_keep_names_and_blank_lines_within_them(spark):
    # Made-up chats whose replies have a line that looks like a speaker's.
    reply = "Let me add up the two numbers you gave.\n\n    x = 40 + 2\n\nAnswer: 42"
    chat = f"User: What is the sum?\nAssistant: {reply}\nUser: And the capital?\nAssistant: {reply}"
    roles = (["user"] + ["assistant"] * 3) * 2
    model = transcripts.train(spark.createDataFrame([(chat, roles)] * 50, "text string, roles array<string>"))
    parts = [(1, 0, chat), (2, 0, chat[:chat.index("\n\nAnswer")]), (2, 1, chat[chat.index("\n\nAnswer") + 1:])]
    found = transcripts.recover_turns(spark.createDataFrame(parts, "conv_id long, part int, text string"), model).orderBy("conv_id", "part", "turn").collect()
    want = [("user", "What is the sum?"), ("assistant", reply), ("user", "And the capital?"), ("assistant", reply)]
    assert [(r.role, r.text) for r in found if r.conv_id == 1] == want
    first, second = ([r for r in found if (r.conv_id, r.part) == (2, k)] for k in (0, 1))
    assert second[0].continued and first[-1].text + "\n" + second[0].text == reply
