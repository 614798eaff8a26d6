"""Reference data on names and scripts, used to detect person names and generate surrogates."""

from __future__ import annotations

# Common given names by script and gender. A name is replaced by another from the same list.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Catherine Charlotte Chloé Claire Claudia Elena Elizabeth Emily Emma "
        "Fatima Hannah Helen Ingrid Isabel Isabelle Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret "
        "Maria María Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofía Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alejandro Alexander Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David Diego Edward "
        "Francisco François George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel "
        "Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas "
        "William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics. Capitalised words that follow one are treated as a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra Srta".split()

# Suffixes that indicate a name's gender and are preserved in its surrogate.
GENDERED_ENDINGS = "a ová ska ski ев ева ин ина ов ова ская ский ας ης ος ου".split()

# The two character sets that synthetic words alternate between, by script: consonants and vowels where applicable.
LETTERS = {
    "Arabic": ("بتجدرسفقكلمن", "اوي"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Devanagari": ("कगचजतदनपबमरलवस", "ािीुेो"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιου"),
    "Han": ("王李张刘陈杨黄赵吴周", "伟芳娜敏静丽强磊军洋"),
    "Hangul": ("김이박최정강조윤장임", "민서준지현우영수은호"),
    "Hebrew": ("בגדזחטלסקרשת", "אהוי"),
    "Hiragana": ("かきくけこさしすせそ", "あいうえお"),
    "Katakana": ("カキクケコサシスセソ", "アイウエオ"),
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
}
