"""Stop word lists. The stop word ratio distinguishes prose from lists, labels and noise."""

# Common articles, pronouns, prepositions, conjunctions and auxiliaries, by language.
STOP_WORDS_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es
        für hat ich im in ist mit nach nicht oder sich sie sind um und von war wie wird zu""",
    "en": """a an and are as at be been but by can for from had has have he his i if in is it its
        not of on or she that the their there they this to was we were which will with you""",
    "es": """a al como con de del el en es esta este ha la las le lo los más no o para pero por que
        se sin sobre su sus un una y ya""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il je la le les mais ne nous on
        ou par pas plus pour que qui sa se son sont sur un une vous""",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
