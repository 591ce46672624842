-- The eight spending categories.
SELECT unnest(['Conveyance, Services, Entertainment & Rent',
               'Durable Goods',
               'Education & Institutional Medical',
               'Food, Beverages & Tobacco',
               'Fuel & Light',
               'Household Consumables & Toiletries',
               'Misc. Goods, Services & Medical (Non-Hosp.)',
               'Pan, Tobacco & Intoxicants']) AS category
