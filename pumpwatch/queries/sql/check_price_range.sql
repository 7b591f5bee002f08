SELECT * FROM typed_prices
WHERE produto IS NOT NULL
    AND preco_medio_revenda NOT BETWEEN if(produto = 'GLP', 40, 0) AND if(produto = 'GLP', 200, 20)
