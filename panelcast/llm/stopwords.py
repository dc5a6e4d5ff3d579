"""Common words of English, French, German and Spanish: articles, pronouns, prepositions and the like."""

COMMON_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he her his i if in into is it its no not of on or our she
    so that the their them they this to was we were which will with would you your
    au aux avec ce cette dans de des du elle en est et il ils la le les leur mais ne nous on ou par pas pour que qui sa
    se ses son sur un une vous
    aber als am auch auf aus bei das dem den der des die ein eine einen einer er es für haben hat ich ihr im in ist mit
    nach nicht noch oder sich sie sind so über um und von vor war wie wird wir zu zum zur
    al como con del el ella ellos en era es esta este fue ha la las lo los más muy no nos o para pero por que se ser
    si sin son su sus un una y ya
    """.split())
