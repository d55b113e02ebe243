"""Lowercase word lists for detecting and replacing person names."""

FEMALE, MALE = "female", "male"

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        alice amanda ana anna anne barbara camille carmen catherine claire claudia elena elizabeth emily emma
        fatima hannah helen isabel isabelle jane jennifer jessica julia karen katharina laura linda lisa lucía
        margaret maria marie mary maría monika nancy olivia patricia priya sabine sarah sofia sophie susan ursula
    """.split(),
    (
        "LATIN",
        MALE,
    ): """
        ahmed alejandro andreas andrew antonio carlos charles christopher daniel david françois george hans
        jacques james javier john joseph josé juan jürgen kevin klaus luis manuel matthew michael michel miguel
        mohammed nicolas pablo paul peter philippe pierre rajesh richard robert stefan steven thomas william wolfgang
    """.split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    (
        "GREEK",
        FEMALE,
    ): "αικατερίνη βασιλική γεωργία δήμητρα ελένη ιωάννα μαρία σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
}

# Honorifics that precede a name, keyed by implied gender.
TITLES = {
    FEMALE: "doña frau madame mademoiselle miss mlle mme mrs ms señora sra srta госпожа κυρία".split(),
    MALE: "herr herrn monsieur mr señor sr господин κύριος".split(),
    None: "dr dra prof доктор".split(),
}
ABBREVIATED_TITLES = "dr dra mlle mme mr mrs ms prof sr sra srta".split()

# Name suffixes that indicate gender, longest first.
GENDERED_ENDINGS = """
    dóttir ская ский овна евна ович евич ова ева ина ová ova ska ski son ов ев ин ος ης ας ου ov a o а я α η
""".split()

# Common Chinese surnames, and the honorifics that follow them.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐韩冯邓曹彭"
HAN_TITLES = ("先生", "女士", "小姐", "太太", "博士", "教授")
