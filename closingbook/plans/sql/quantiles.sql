SELECT unnest([0.05, 0.25, 0.5, 0.75, 0.95]) AS p,
       unnest(quantile_cont(target, [0.05, 0.25, 0.5, 0.75, 0.95])) AS value
FROM /*panel*/ x
