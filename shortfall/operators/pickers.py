"""Pickers behind the spellings of their names.

Senders write a picker's name as they like: in capitals, surname first, with
stray blanks, in Cyrillic or in Latin letters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cyrillic letters and how names spell them in Latin; hard and soft signs are left out.
LETTERS = ("абвгдеёзийклмнопрстуфхыэъь", "abvgdeeziyklmnoprstufhye")
LONG_LETTERS = {"ж": "zh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "sch", "ю": "yu", "я": "ya"}


def picker_key(name: str | Column) -> Column:
    """The words of a name in Latin letters and alphabetical order: the same for all spellings of it."""
    column = F.col(name) if isinstance(name, str) else name
    latin = reduce(lambda text, letter: F.replace(text, F.lit(letter[0]), F.lit(letter[1])), LONG_LETTERS.items(),
                   F.translate(F.lower(column), *LETTERS))
    words = F.filter(F.split(latin, r"(?U)\s+"), lambda word: word != "")
    return F.array_join(F.array_sort(words), " ")


def unify_assemblers(assemblies: DataFrame) -> DataFrame:
    """Each spelling with the picker's most frequent one, and the tasks of both; blank names are left out."""
    names = assemblies.groupBy("assembler").agg(F.count(F.lit(1)).alias("tasks")).withColumn("picker", picker_key("assembler"))
    same = Window.partitionBy("picker")  # over spellings, not tasks
    return names.filter("picker <> ''").select(
        "assembler", F.min_by("assembler", F.struct(-F.col("tasks"), "assembler")).over(same).alias("picker_name"),
        "tasks", F.sum("tasks").over(same).alias("picker_tasks"))
