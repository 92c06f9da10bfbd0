"""Find licence statements in documents with ordered signature rules.

A text becomes a row of lower-case words. One expression tells which texts could
hold a statement at all. On those, the rules are tried in order of priority: the
full statements ("licensed under ...") of every licence first, bare names last. Short
names that also mean other things ("MIT", "Apache") count only in a statement. A
rule runs only if the text has its keyword.

Every find is an interval of words. Its words are overwritten by marks, the first of
which tells the rule and the length, so a find within the interval of an earlier rule,
or across its edge, is suppressed: "General Public License" is no find of its own in
"GNU Affero General Public License". The marks keep the words' places, and the
intervals are read off them at the end. The time grows with the length of the text,
however many statements it has.

The rules are a plain list and everything is a DataFrame expression. A statement
of any length and place in the text is found. Null texts count as empty; repeated
rows are scanned each; other columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import whole_text

#: What stands between words: all ASCII characters but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always give their label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, keyword and the licence's name as words. A versioned name comes before the general one.
LICENCES = (
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("agpl-3.0", "agpl", r"agpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("agpl", "agpl", r"agpl"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?: version)? ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl(?: v?1 [1-3])?(?: only| or later)?"),
    ("apache-2.0", "apache", r"apache (?:software )?(?:licen[sc]e )?(?:version |v)?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e (?:version |v)?1 1"),
    ("apache", "apache", r"apache (?:software )?licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-4.0", "cc by 4", r"cc by 4 0"),
    ("cc-by-3.0", "cc by 3", r"cc by 3 0"),
    ("cc-by-nc-nd", "noncommercial", r"(?:creative commons )?attribution noncommercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "noncommercial", r"(?:creative commons )?attribution noncommercial share ?alike"),
    ("cc-by-nc", "noncommercial", r"(?:creative commons )?attribution noncommercial"),
    ("cc-by-sa", "attribution share", r"(?:creative commons )?attribution share ?alike"),
    ("cc-by", "commons attribution", r"creative commons attribution"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licen[sc]es by nc nd"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licen[sc]es by nc sa"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licen[sc]es by nc"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licen[sc]es by nd"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licen[sc]es by sa"),
    ("cc-by", "creativecommons", r"creativecommons org licen[sc]es by"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("mit-0", "mit no attribution", r"mit no attribution(?: licen[sc]e)?"),
    ("mit", "mit", r"mit licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?: licen[sc]e)?|bsd (?:3|three) clause(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?: licen[sc]e)?|bsd (?:2|two) clause(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd(?: licen[sc]e)?|bsd (?:4|four) clause(?: licen[sc]e)?"),
    ("bsd", "bsd", r"(?:new |modified |simplified )?bsd(?: style)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?1 1"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("mpl-2.0", " mpl", r"mpl(?: version)? v?2(?: 0)?"),
    ("mpl-1.1", " mpl", r"mpl(?: version)? v?1 1"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e"),
    ("eupl-1.2", "european", r"european union public licen[sc]e"),
    ("eupl-1.2", "eupl", r"eupl(?: v?1 2)?(?! v?[0-9])"),
    ("cddl-1.0", "common development", r"common development and distribution licen[sc]e"),
    ("cddl-1.0", "cddl", r"cddl(?: v?1 0)?(?! v?[0-9])"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e(?: 2(?: 0)?)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("odbl-1.0", "open database", r"open database licen[sc]e"),
    ("odbl-1.0", "odbl", r"odbl(?: v?1 0)?"),
    ("odc-by", "open data commons", r"open data commons attribution(?: licen[sc]e)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e"),
    ("psf-2.0", "python software", r"python software foundation licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("ogl-uk", "open government", r"open government licen[sc]e"),
    ("busl-1.1", "business source", r"business source licen[sc]e"),
    ("busl-1.1", "busl", r"busl(?: 1 1)?"),
    ("public-domain", "public domain", r"(?:in|to|into) the public domain"),
    ("all-rights-reserved", "rights reserved", r"all rights reserved"),
)

#: Identifiers and short names that give their label only where a statement leads to them.
SHORT_NAMES = (
    ("mit-0", " mit 0", r"mit 0"),
    ("mit", " mit", r"mit"),
    ("mit", " expat", r"expat"),
    ("x11", " x11", r"x11"),
    ("bsd", " bsd", r"(?:new |modified |simplified )?bsd"),
    ("isc", " isc", r"isc"),
    ("apache-1.1", " apache", r"apache 1 1"),
    ("apache", " apache", r"apache(?! v?[0-9])"),
    ("mpl", " mpl", r"mpl(?! v?[0-9])"),
    ("epl-2.0", " epl", r"epl(?: version)? v?2(?: 0)?"),
    ("epl-1.0", " epl", r"epl(?:(?: version)? v?1 0)?(?! v?[0-9])"),
    ("artistic-2.0", " artistic", r"artistic 2(?: 0)?"),
    ("bsl-1.0", " bsl", r"bsl 1 0"),
    ("zlib", " zlib", r"zlib"),
    ("odc-by", " odc by", r"odc by(?: 1 0)?"),
    ("ofl-1.1", " ofl", r"(?:sil )?ofl(?: 1 1)?(?! v?[0-9])"),
    ("psf-2.0", " psf", r"psf(?: 2 0)?"),
    ("psf-2.0", " python 2", r"python 2 0"),
    ("postgresql", " postgresql", r"postgresql"),
    ("ogl-uk", " ogl", r"ogl(?: uk)?(?: [1-3] 0)?"),
)

#: Sentences of the licences' own texts and notices: label, keyword and words.
TEXTS = (
    ("bsl-1.0", "or organization obtaining", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("mit", "hereby granted free", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd-3-clause", "to endorse or promote", r"neither the names? of .{1,200} may be used to endorse or promote products derived from this software"),
    ("bsd", "source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "without a written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("apache-2.0", "may not use this file", r"you may not use this file except in compliance with the licen[sc]e"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0"),
    ("agpl-3.0", "affero", r"affero general public licen[sc]e as published by the free software foundation either version 3"),
    ("lgpl-2.1", "lesser", r"lesser general public licen[sc]e as published by the free software foundation either version 2 1"),
    ("lgpl-3.0", "lesser", r"lesser general public licen[sc]e as published by the free software foundation either version 3"),
    ("gpl-2.0", "either version 2", r"general public licen[sc]e as published by the free software foundation either version 2"),
    ("gpl-3.0", "either version 3", r"general public licen[sc]e as published by the free software foundation either version 3"),
)
#: How sure a sentence of a licence's text is.
_TEXT_SCORE = 0.95
#: A statement that something is not under a licence. It has no label, and its next words name none.
_DENIAL = (" under", r"(?:not|never|no longer) (?:being )?(?:licen[sc]ed|released|distributed|published|available|provided) under(?: [^ /]+){1,5}", None, 0.0)

#: How a statement leads to the name, and how sure a find then is; best first.
FORMS = (
    (r"spdx licen[sc]e identifier ", 1.0),
    (r"(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the |an? )?", 0.95),
    (r"(?:subject to|covered by|governed by|under) (?:the )?(?:terms of )?(?:the |an? )?", 0.85),
    (r"", 0.7),
)
#: How many of the forms, from the first, lead to a short name.
_SHORT_FORMS = 2
#: What stands between a find's last mark and the next name of the same statement, and how sure that one is.
_NEXT = (r"(?<=/[0-9:]{0,12} )(?:and|or) (?:the |an? )?", 0.85)
#: How sure a phrase alone is.
_PHRASE_SCORE = 0.6

#: Every rule and phrase has one of these in it, or fits one of the patterns below, which are tried where their first word is.
_NEEDLES = ("licen", "gpl", "cc0", "wtfpl", "creativecommons", "apache", "rights", "domain", "clause", "attribution",
            "gfdl", "eupl", "cddl", "odbl", "busl", "hereby", "endorse", "binary", "misrepresented", "unencumbered")
_PATTERNS = {
    "cc": f"cc{_BETWEEN}by",
    "mpl": f"mpl{_BETWEEN}(?:version{_BETWEEN})?v?[12]",
    "under": f"under{_BETWEEN}(?:(?:the|terms|of|an?){_BETWEEN})*(?:new|modified|simplified|sil|{'|'.join(sorted({k.split()[0] for _, k, _ in SHORT_NAMES}))})",
}


def signature_rules() -> list[tuple[str, str, str | None, float]]:
    """All rules by priority: keyword, regular expression of the words, label, score."""
    def rules(names, lead, score):
        return [(keyword, f"{lead}(?:{name})", label, score) for label, keyword, name in names]

    found = [_DENIAL, *rules(TEXTS, "", _TEXT_SCORE)]
    for i, form in enumerate(FORMS[:-1]):
        found += rules(LICENCES, *form) + (rules(SHORT_NAMES, *form) if i < _SHORT_FORMS else [])
    # Both ways through the list, as a statement can name them in any order.
    return found + rules(SHORT_NAMES, *_NEXT) + rules(SHORT_NAMES[::-1], *_NEXT) + rules(LICENCES, *FORMS[-1])


def _candidate(lower_text: Column) -> Column:
    """False only for texts that can't hold a statement."""
    found = F.lit(False)
    for needle in _NEEDLES:
        found = found | F.contains(lower_text, F.lit(needle))
    for word, pattern in _PATTERNS.items():
        found = found | (F.contains(lower_text, F.lit(word)) & lower_text.rlike(pattern))
    return found


def _marked(words: Column) -> Column:
    """The words with every find overwritten: ``/rule:length`` for its first word and ``/`` for the others.

    ``words`` have single spaces around them.
    """
    rules = F.array(*(
        F.struct(F.lit(keyword).alias("keyword"), F.lit(f" ({pattern})(?= )").alias("pattern"), F.lit(f"/{k}:").alias("mark"))
        for k, (keyword, pattern, _, _) in enumerate(signature_rules())
    ))

    def overwrite(find: Column, rule: Column) -> Column:
        others = F.regexp_replace(F.regexp_replace(find, "^[^ ]+", ""), "[^ ]+", "/")
        return F.concat(rule["mark"], (F.length(others) / 2 + 1).cast("int").cast("string"), others)

    def apply(state: Column, rule: Column) -> Column:
        # No word has a control character, so every second piece is a find.
        pieces = F.split(F.regexp_replace(state, rule["pattern"], F.lit(" \x01$1\x01")), "\x01")
        marked = F.array_join(F.transform(pieces, lambda p, i: F.when(i % 2 == 1, overwrite(p, rule)).otherwise(p)), "")
        return F.when(F.contains(state, rule["keyword"]) & F.regexp_like(state, rule["pattern"]), marked).otherwise(state)

    return F.aggregate(rules, words, apply)


def _finds(marked: Column) -> Column:
    """The intervals of the finds, in the order of the text."""
    rules = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(score).alias("score")) for _, _, label, score in signature_rules()))

    def find(word: Column, i: Column) -> Column:
        rule = F.get(rules, F.regexp_extract(word, "^/([0-9]+)", 1).cast("int"))
        return F.when(F.length(word) > 1, F.when(F.startswith(word, F.lit("/")), F.struct(
            (i - 1).cast("long").alias("first_word"), F.substring_index(word, ":", -1).cast("long").alias("n_words"),
            rule["label"].alias("label"), rule["score"].alias("score"))))

    found = F.array_compact(F.transform(F.split(marked, " "), find))
    return F.filter(found, lambda f: f["label"].isNotNull())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every document.

    Returns ``doc_id, n_words``; of the ``PHRASES``, the number of places
    (``n_base``), the first and last word they start at (``first_word``,
    ``last_word``, from 0, null without any) and their labels (``base_labels``);
    ``labels`` of phrases and rules together, both sorted and joined by commas;
    ``score``, 0 to 1, how sure the best find is; and ``finds``, what the rules found:
    ``first_word, n_words, label, score`` of each, in the order of the text.
    """
    def n_words(part: Column) -> Column:
        return ((F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2).cast("long")

    # Each word has a space of its own on both sides, so neighbouring phrases share none.
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace("lower_text", _BETWEEN, "  ")), F.lit(" "))
    rows = docs.select("doc_id", F.lower(whole_text()).alias("lower_text"))
    rows = rows.select("doc_id", F.regexp_count("lower_text", F.lit(_WORD)).cast("long").alias("n_words"),
                       F.when(_candidate(F.col("lower_text")), spaced).alias("words"))
    places = []
    for phrase, label in PHRASES.items():
        sought = f" {phrase.replace(' ', '  ')} "
        size = len(phrase.split())
        times = (F.length("words") - F.length(F.replace("words", F.lit(sought), F.lit("")))) / len(sought)
        places.append(F.when(F.contains("words", F.lit(sought)), F.struct(
            F.lit(label).alias("label"), times.cast("long").alias("times"),
            n_words(F.substring_index("words", sought, 1)).alias("first"),
            (F.col("n_words") - n_words(F.substring_index("words", sought, -1)) - size).alias("last"),
        )))
    found = F.when(F.col("words").isNotNull(), F.array_compact(F.array(*places)))
    rows = rows.select(
        "doc_id", "n_words", F.coalesce(found, F.array()).alias("base"),
        F.when(F.col("words").isNotNull(), _marked(F.replace("words", F.lit("  "), F.lit(" ")))).alias("marked"),
    )
    none = F.array().cast("array<struct<first_word:bigint,n_words:bigint,label:string,score:double>>")
    rows = rows.select("*", F.when(F.contains("marked", F.lit(" /")), _finds(F.col("marked"))).alias("found"))
    rows = rows.select("doc_id", "n_words", "base", F.coalesce("found", none).alias("finds"))
    return rows.select(
        "doc_id", "n_words",
        F.aggregate("base", F.lit(0).cast("long"), lambda n, p: n + p["times"]).alias("n_base"),
        F.array_min("base.first").alias("first_word"),
        F.array_max("base.last").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base.label", "finds.label")), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max("finds.score"), F.lit(0.0)), F.when(F.size("base") > 0, _PHRASE_SCORE).otherwise(0.0)).alias("score"),
        "finds",
    )
