"""Constants of the coverage study.

Every value here fixes a result: marker words of the census sheets, age bands,
recoding rules and code corrections. Plans take them as defaults so a caller
can override them for another edition of the inputs.
"""

from __future__ import annotations

# Census sheet words in the label column: a row whose label contains the area
# marker opens an area block; heading and total rows are dropped; the summary
# word opens the national summary, which ends the useful part of a sheet.
AREA_MARKER = "AREA"
# The heading words: the column heading row above the ages and the row
# carrying a block's printed total.
HEADING_ROW_WORD = "Edad"
TOTAL_ROW_WORD = "Total"
HEADING_WORDS = (HEADING_ROW_WORD, TOTAL_ROW_WORD)
SUMMARY_WORD = "RESUMEN"

# Header names of the delivered directory and registry files, for the columns
# that the reports need: raw table column -> header.
DIRECTORY_HEADERS = {
    "province_id": "ID_PROV",
    "province": "Provincia",
    "department_id": "ID_DEPTO",
    "name": "Nombre",
    "mail": "Mail ",
    "capacity": "Capacidad",
}
REGISTRY_HEADERS = {
    "school_id": "Cueanexo",
    "locality_id": "Código de localidad",
    "department": "Departamento",
    "mainstream": "Común",
    "nursery": "Nivel inicial - Jardín maternal",
    "preschool": "Nivel inicial - Jardín de infantes",
    "primary_school": "Primario",
    "secondary_school": "Secundario",
    "technical": "Secundario - INET",
}

# The edition in the file name of a corrected census sheet, before the extension.
EDITION_IN_NAME = r"-v([0-9]+)(?=\.[^.]*$)"

# Age bands, inclusive upper bounds, first match wins: (upper age, band name).
AGE_BANDS = ((4, "kindergarten"), (12, "primary"), (17, "secondary"))

# Band labels of the long population table, in band order, then the total.
BAND_LABELS = (("kindergarten", "0-4"), ("primary", "05-12"), ("secondary", "13-17"))
TOTAL_LABEL = "total"

# Capital districts: a department name containing this word is merged into
# the capital department.
CAPITAL_DISTRICT_WORD = "Comuna"
CAPITAL_DEPARTMENT_ID = 2000
CAPITAL_DEPARTMENT_NAME = "CABA"

# Census codes of two southern departments that differ from the other
# sources: census code -> department code.
CENSUS_CODE_FIXES = {94015: 94014, 94008: 94007}

# Province short names: first pattern contained in the long name wins.
PROVINCE_SHORT_NAMES = (("Ciudad", "CABA"), ("Tierra", "Tierra del Fuego"))

# Geographic codes nest by thousands: locality / 1000 is the department,
# department / 1000 the province.
CODE_STEP = 1000

# School levels of the model: (level_id, level name, registry flag columns).
SCHOOL_LEVELS = (
    (1, "jardin", ("nursery", "preschool")),
    (2, "primaria", ("primary_school",)),
    (3, "secundaria", ("secondary_school", "technical")),
)
FLAG_TRUE = "1"
MAINSTREAM_TRUE = "1"

# Trend levels of the chart data: (level name, population column, school count column).
TREND_LEVELS = (
    ("jardin", "pop_kindergarten", "kindergartens"),
    ("primaria", "pop_primary", "primaries"),
    ("secundaria", "pop_secondary", "secondaries"),
)

# Centres with capacity strictly above this count as large.
LARGE_CENTRE_SEATS = 100

# Fixed row cut of the census kept by the published cleaning step.
CENSUS_ROW_CUT = 53949

# White space as Python's str.split() understands it: the ASCII controls
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators U+001C to U+001F, space, U+0085, no-break space,
# ogham space mark, the spaces U+2000 to U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Rows of an ordered input per bucket when filling or numbering in order:
# a hot source is split into buckets of this many positions, so no task has
# to hold more than one bucket.
ORDER_BUCKET_ROWS = 1 << 20

# Relative rank accuracy of approximate quartiles (1 / accuracy of n).
APPROX_QUANTILE_ACCURACY = 10000

# Tukey whisker reach in interquartile ranges.
WHISKER_IQR = 1.5
