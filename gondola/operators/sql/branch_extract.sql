SELECT id_comercio, id_bandera, id_sucursal, sucursales_nombre, sucursales_tipo, sucursales_calle, sucursales_numero
FROM branches_all WHERE archive = (SELECT archive FROM cur)
