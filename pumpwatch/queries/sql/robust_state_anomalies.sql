-- Medians of thousandths are whole, half or quarter numbers, which doubles hold exactly.
WITH centred AS (
    SELECT *, (preco_medio_revenda * 1000)::DOUBLE AS price,
        median(price) OVER (PARTITION BY uf_sigla, produto, data_inicial) AS centre
    FROM current_prices
), scaled AS (
    SELECT *, median(abs(price - centre)) OVER (PARTITION BY uf_sigla, produto, data_inicial) AS spread FROM centred
)
SELECT codigo_ibge, produto, data_inicial, uf_sigla, preco_medio_revenda, centre / 1000 AS median_price,
    spread / 1000 AS mad, 0.6745 * (price - centre) / spread AS robust_z
FROM scaled WHERE spread > 0 AND 6745 * abs(price - centre) > 35000 * spread
