"""Default English stop lists, used when no ``stop_words`` table is provided."""

# Function words and headline filler, excluded from the live word counts.
SHORT_STOP_WORDS = frozenset("""
    the a an and or but if then else for of to in on at by with from is are was were be been being
    this that these those it its as not no do does did has have had will would can could should
    may might says say said new over into up down out off about after before you your we our i he
    she they them his her their us more than also just like get got one two amid via
    """.split())

# Rankings and digests also exclude question and place words.
LONG_STOP_WORDS = SHORT_STOP_WORDS.union(
    "what when where who how why which while there here".split()
)
