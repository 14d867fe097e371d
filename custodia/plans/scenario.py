"""Parameters of the governed estate: roles, entitlements, masks and dates.

These are the settings a governance team would keep in configuration. The
jobs in ``custodia.plans`` read them; the operators take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from custodia.operators.policies import ADMIN, ANALYST, ENGINEER, ProjectionConstraint, ValueFilter

# Reports are computed as of this instant so that they repeat.
AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)
AS_OF_DATE = dt.date(2027, 1, 1)

VIEWER = "GLOBAL_VIEWER"
SYSADMIN = "SYSADMIN"

# Primary roles that governed reads are answered for.
CORE_ROLES = (ADMIN, ANALYST, ENGINEER)
READ_ROLES = (ADMIN, ANALYST, ENGINEER, VIEWER)
ALL_ROLES = (ADMIN, ANALYST, ENGINEER, VIEWER, SYSADMIN)

# Departments each role may see in the employee table (row-access policy on
# departement); an active role adds its departments; the viewer has none.
DEPARTMENTS_BY_ROLE = {
    ANALYST: ("Commercial", "Marketing", "Communication"),
    ENGINEER: ("Informatique", "Recherche & Développement", "Production"),
}

# Sectors each primary role is entitled to in the company table (entitlement
# table of the sector row-access policy).
SECTORS_BY_ROLE = {
    ANALYST: ("Banque & Finance", "Assurance", "Conseil"),
    ENGINEER: ("Technologie", "Télécommunications", "Industrie"),
    VIEWER: ("Banque & Finance", "Assurance", "Conseil", "Technologie", "Télécommunications",
             "Industrie", "Santé", "Luxe", "Distribution"),
}

DEPARTMENT_POLICY = ValueFilter("departement", DEPARTMENTS_BY_ROLE, by_active_set=True)
SECTOR_POLICY = ValueFilter("secteur_activite", SECTORS_BY_ROLE, by_active_set=False)

# Row-access policies by table: (policy name, table, column).
ROW_ACCESS_POLICIES = (
    ("RAP_DEPARTEMENT", "personnel", "departement"),
    ("RAP_SECTEUR", "entreprises", "secteur_activite"),
)

# Projection constraints: strict columns only for the admin; internal ones
# for the admin and the engineer.
PROJECTION_CONSTRAINTS = {
    "personnel": (ProjectionConstraint("PROJ_STRICT", ("nir", "numero_passeport"), (ADMIN,)),),
    "access_logs": (ProjectionConstraint("PROJ_INTERNE", ("payload",), (ADMIN, ENGINEER)),),
}

# Semantic category of every tag-masked employee column; None marks a date.
# Categories not listed among the analyst masks read as a hash.
PERSONNEL_MASKED = {
    "email_pro": "EMAIL",
    "telephone_pro": "FR_PHONE",
    "telephone_perso": "FR_PHONE",
    "iban": "FR_IBAN",
    "nir": "OTHER",
    "numero_passeport": "OTHER",
    "permis_conduire": "OTHER",
    "date_naissance": None,
}

# Columns of the governed employee extract.
EXTRACT_COLUMNS = ("employe_id", "prenom", "nom", "departement", "poste", "email_pro",
                   "telephone_pro", "iban", "permis_conduire", "date_naissance")

# Account allow-list of models any role may call without a model grant.
MODEL_ALLOWLIST = ("atlas-mini", "delta-embed-1024")

# Where each model is hosted, and the region groups of the residency setting.
MODEL_REGIONS = {
    "atlas-mini": "eu-west",
    "atlas-pro": "eu-west",
    "delta-embed-1024": "eu-central",
    "boreal-8b": "us-east",
    "boreal-70b": "us-east",
    "cirrus-r1": "us-west",
    "ember-translate": "ap-southeast",
}
REGION_GROUPS = {"EU": ("eu-west", "eu-central"), "US": ("us-east", "us-west")}
HOME_REGION = "eu-west"
RESIDENCY_SETTING = "EU"

# Feature roles: whether each covers every AI function, and the functions that
# are left out of that or, for the others, the only ones covered.
FEATURE_ROLES = {
    "AI_FULL_USER": (True, ()),
    "AI_FUNCTIONS_USER": (True, ("EMBED_TEXT",)),
    "AI_EMBED_USER": (False, ("EMBED_TEXT",)),
    "AI_AGENT_USER": (False, ()),
    "AI_CODE_USER": (False, ()),
}
AI_PRIVILEGE = "USE AI FUNCTIONS"

# Pattern of queries that call a model, matched case-insensitively.
MODEL_QUERY_PATTERN = "%CORTEX%COMPLETE%"

# Daily credit limit per (user, client); 0 disables use.
DEFAULT_DAILY_CREDITS = "5"
DAILY_CREDIT_OVERRIDES = ((1, "NOTEBOOK", "0"),)

# Classification of the estate: monitored databases and their settings.
MONITORED_DATABASES = {
    "NORDIA_RH": dict(min_age_days=0, validity_days=30, classify_views=False),
    "NORDIA_CRM": dict(min_age_days=0, validity_days=30, classify_views=False),
    "NORDIA_FINANCE": dict(min_age_days=0, validity_days=30, classify_views=False),
}

# Hand-set sensitivity tags, applied in this order after classification.
MANUAL_TAG_UPDATES = (
    ("personnel", "date_naissance", "SENSIBILITE", "SENSIBLE"),
    ("personnes", "date_naissance", "SENSIBILITE", "SENSIBLE"),
    ("personnel", "permis_conduire", "SENSIBILITE", "SENSIBLE"),
    ("factures", "montant_ht", "SENSIBILITE", "INTERNE"),
    ("factures", "montant_ttc", "SENSIBILITE", "INTERNE"),
    ("personnel", "poste", "SENSIBILITE", "CONFIDENTIEL"),
)

# The employee table in the warehouse catalogue: (database, schema, table).
QUALIFIED_PERSONNEL = ("NORDIA_RH", "EMPLOYES", "PERSONNEL")
