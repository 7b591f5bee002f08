"""Domain constants for the fuel-price surveys."""

# Supported feeds for survey files.
WEEKLY_FEED = "semanal_revenda"
MONTHLY_FEED = "mensal_revenda"
STATION_FEED = "posto_revendedor"
FEEDS = (WEEKLY_FEED, MONTHLY_FEED, STATION_FEED)

# This feed is ingested only when explicitly requested.
WHOLESALE_FEED = "preco_distribuicao"

# Alternative source column names mapped to their canonical names, in order of precedence.
COLUMN_ALIASES = {
    "no_de_postos": "numero_de_postos_pesquisados",
    "n_de_postos": "numero_de_postos_pesquisados",
    "preco_medio_r_l": "preco_medio_revenda",
}

# The product labels that the surveys are expected to use.
GASOLINE = "GASOLINA COMUM"
ETHANOL = "ETANOL HIDRATADO"
DIESEL = "OLEO DIESEL S10"
BOTTLED_GAS = "GLP"
PRODUCTS = (
    GASOLINE,
    "GASOLINA ADITIVADA",
    ETHANOL,
    "OLEO DIESEL",
    DIESEL,
    BOTTLED_GAS,
    "GNV",
)

# The 27 states, keyed by two-letter code. Used as the default when a lake has no state map of its own.
STATES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AP": "Amapá",
    "AM": "Amazonas",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MT": "Mato Grosso",
    "MS": "Mato Grosso do Sul",
    "MG": "Minas Gerais",
    "PA": "Pará",
    "PB": "Paraíba",
    "PR": "Paraná",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RS": "Rio Grande do Sul",
    "RO": "Rondônia",
    "RR": "Roraima",
    "SC": "Santa Catarina",
    "SP": "São Paulo",
    "SE": "Sergipe",
    "TO": "Tocantins",
}
STATE_CODES = tuple(STATES)
