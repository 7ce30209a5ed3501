"""Lowercase stop words for several European languages."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": """a about after all an and any are as at be because been but by can could did do does
        each for from had has have he her him his how i if in into is it its many more much my no
        not of on or our she so some than that the their them then there these they this to was we
        were what when where which while who why will with would you your""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es
        für hat ich im in ist mit nach nicht noch oder sich sie sind über um und von vor war wenn
        wie wir wird zu zum zur""",
    "es": """a al como con de del el ella en es esta este ha la las le lo los más no o para pero por
        que se si sin sobre son su sus un una y""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous
        on ou par pas plus pour que qui sa se ses son sont sur un une vous""",
    "it": "a al che come con da del della di e è gli i il in la le lo ma non per più si un una",
    "nl": "aan als dat de die een en het in is maar met niet om ook op te van voor zijn",
    "pt": "a ao as com da das de do dos e é em mais na não no o os para por que se um uma",
}

STOP_WORDS = frozenset(" ".join(_STOP_WORDS_BY_LANGUAGE.values()).split())
