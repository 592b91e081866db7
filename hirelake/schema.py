"""Column names, types and fixed vocabularies of the job-posting tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen posting fields, in the order the job board exports them.
POSTING_FIELDS = [
    "job_title",
    "salary_estimate",
    "job_description",
    "rating",
    "company_name",
    "location",
    "headquarters",
    "size",
    "founded",
    "type_of_ownership",
    "industry",
    "sector",
    "revenue",
    "competitors",
    "easy_apply",
]

# CSV header names the landing files use, in export order (lower-case form).
EXPECTED_HEADER = [
    "listing id",
    "scraped at",
    "job title",
    "salary estimate",
    "job description",
    "rating",
    "company name",
    "location",
    "headquarters",
    "size",
    "founded",
    "type of ownership",
    "industry",
    "sector",
    "revenue",
    "competitors",
    "easy apply",
]

# Raw CSV columns as read, with the landing file's relative path first.
RAW_CSV_COLUMNS = ["source_file", "listing_id", "scraped_at"] + POSTING_FIELDS

# Staged table: listing id, the posting fields, scrape time, load date and its parts.
STAGED_COLUMNS = (
    ["listing_id"] + POSTING_FIELDS + ["scraped_at", "source_date", "year", "month", "day"]
)
PARTITION_COLUMNS = ["year", "month", "day"]

STAGED_SCHEMA = T.StructType(
    [T.StructField("listing_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in POSTING_FIELDS]
    + [
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("source_date", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

# Column of the staged table that names the incremental batch a row came with.
LOAD_ID = "load_id"

# Enriched output table, in publishing order.
ENRICHED_COLUMNS = [
    "listing_id",
    "job_title",
    "salary_estimate",
    "rating",
    "company_name",
    "location",
    "headquarters",
    "size",
    "founded",
    "type_of_ownership",
    "industry",
    "sector",
    "revenue",
    "competitors",
    "easy_apply",
    "source_date",
    "job_experience",
    "min_years_experience",
    "python",
    "scala",
    "java",
    "sql",
    "aws",
    "azure",
    "gcp",
    "min_salary",
    "max_salary",
    "avg_salary",
    "job_level",
    "is_remote",
    "is_relocation",
]

# Number words rewritten as digits before experience is read: word -> digits.
NUMBER_WORDS = {
    "one": "1",
    "two": "2",
    "three": "3",
    "four": "4",
    "five": "5",
    "six": "6",
    "seven": "7",
    "eight": "8",
    "nine": "9",
    "ten": "10",
    "eleven": "11",
    "twelve": "12",
    "thirteen": "13",
    "fourteen": "14",
    "fifteen": "15",
    "sixteen": "16",
    "seventeen": "17",
    "eighteen": "18",
    "nineteen": "19",
    "twenty": "20",
}

# Seniority spellings (lower case) and the label each one maps to.
LEVEL_LABELS = {
    "entry-level": "Entry-Level",
    "junior": "Junior",
    "jr": "Junior",
    "mid-level": "Mid-Level",
    "senior": "Senior",
    "sr": "Senior",
    "executive": "Executive",
    "exec": "Executive",
    "lead": "Lead",
    "regular": "Regular",
}

# The seven seniority labels, in order of the first spelling that maps to each.
LEVELS = ["Entry-Level", "Junior", "Mid-Level", "Senior", "Executive", "Lead", "Regular"]

# Description flags of the enrichment job: flag name -> phrases.
LANGUAGE_TERMS = {"python": ["python"], "scala": ["scala"], "java": ["java"], "sql": ["sql"]}
AWS_PHRASES = ["aws", "amazon web services"]
AZURE_PHRASES = ["azure", "microsoft azure"]
GCP_PHRASES = ["gcp", "google cloud platform"]
WORK_MODE_TERMS = {"is_remote": "remote", "is_relocation": "relocation"}

# Renames of the local cleaning job: staged name -> local name.
LOCAL_RENAMES = {
    "location": "job_location",
    "size": "company_size",
    "industry": "company_industry",
    "sector": "company_sector",
    "revenue": "company_revenue",
    "founded": "Founded",
    "competitors": "Competitors",
}

# Placeholder value the job board writes for unknown fields.
SENTINEL = "-1"
SENTINEL_TO_NULL = ["founded", "easy_apply"]
SENTINEL_TO_UNKNOWN = [
    "industry",
    "size",
    "sector",
    "revenue",
    "competitors",
    "type_of_ownership",
]
