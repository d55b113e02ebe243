"""Lowercase stop words for English, French, German and Spanish."""

ENGLISH = """
    a an and are as at be been but by can for from had has have he in is it not of on or she that the they
    this to was we were will with you
"""
FRENCH = "au aux avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui sont sur un une"
GERMAN = "als auch auf das dem den der des die ein eine er es für im in ist mit nicht sich sie sind und von zu"
SPANISH = "al como con de del el en es la las lo los no para por que se su un una y"

COMMON_WORDS = tuple(sorted(set(f"{ENGLISH} {FRENCH} {GERMAN} {SPANISH}".split())))
