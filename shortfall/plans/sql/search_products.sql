-- Lines where both terms 'ламинат' and '8 мм' occur (any case) in SKU, title or parent order.
SELECT p.id, p.lm_code, p.title, a.order_number FROM products p LEFT JOIN assemblies a ON a.id = p.assembly_id
WHERE (coalesce(contains(lower(p.lm_code), 'ламинат'), false) OR coalesce(contains(lower(p.title), 'ламинат'), false) OR coalesce(contains(lower(a.order_number), 'ламинат'), false))
  AND (coalesce(contains(lower(p.lm_code), '8 мм'), false) OR coalesce(contains(lower(p.title), '8 мм'), false) OR coalesce(contains(lower(a.order_number), '8 мм'), false))
