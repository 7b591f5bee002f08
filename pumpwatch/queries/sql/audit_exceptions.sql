WITH entries AS (
    SELECT DISTINCT nome_anp_normalizado AS name, uf_sigla AS state, codigo_ibge AS code FROM name_exceptions
), audited AS (
    SELECT *, unnest(if(name IS NULL OR state IS NULL OR code IS NULL, ['incomplete'], [
        if(name <> trim(regexp_replace(lower(strip_accents(name)), '[ \t\n\f\r]+', ' ', 'g')), 'not_normalized', NULL),
        (SELECT if(count(*) > 1, 'repeated_key', NULL) FROM name_exceptions
         WHERE nome_anp_normalizado = name AND uf_sigla = state),
        (SELECT if(count(DISTINCT codigo_ibge) > 1, 'conflict', NULL) FROM name_exceptions
         WHERE nome_anp_normalizado = name AND uf_sigla = state),
        (SELECT if(count(*) = 0, 'unknown_code', if(count(*) FILTER (uf_sigla = state) = 0, 'other_state', NULL))
         FROM municipality_dimension WHERE codigo_ibge = code),
        (SELECT if(count(codigo_ibge) > 0, 'shadowed', NULL) FROM municipality_dimension
         WHERE nome_municipio_normalizado = name AND uf_sigla = state)
    ])) AS problem
    FROM entries
)
SELECT name AS nome_anp_normalizado, state AS uf_sigla, code AS codigo_ibge, problem FROM audited
    WHERE problem IS NOT NULL
