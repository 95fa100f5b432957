"""Names of people and their later mentions."""

import re

from tripaudit.llm import pii


def test_common_names_titles_and_later_mentions(spark):
    # Made up: nobody in particular is meant.
    text = "Michael Smith met Prof. Dr. Okoro. Smith said that Okoro's Smithy and Jennifer Brown agreed."
    row = pii.replace_personal_data(spark.createDataFrame([(text,)], "text string"), "key").first()
    parts = re.fullmatch(r"([\w-]+) ([\w-]+) met Prof\. Dr\. ([\w-]+)\. ([\w-]+) said that ([\w-]+)'s Smithy and "
                         r"([\w-]+) ([\w-]+) agreed\.", row.text)
    assert parts, row.text
    michael, smith, okoro, smith2, okoro2, *_ = parts.groups()
    assert smith == smith2 and okoro == okoro2 and row.n_entities == 5
    assert {"Michael", "Smith", "Okoro", "Jennifer", "Brown"}.isdisjoint(parts.groups())
